-- Nearest default centroid (label j: 0.75 on axis j, 0.25 elsewhere) of each valid
-- taste vector; squared distances rounded to 9 places, ties to the lowest label.
WITH req AS (SELECT DISTINCT ON (request_id) request_id, payload FROM taste_requests),
items AS (
  SELECT request_id,
         list_transform(string_split(payload, ','), lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')) AS it
  FROM req
), nums AS (
  SELECT request_id, it,
         list_transform(it, lambda s: CASE WHEN regexp_full_match(s, '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
                                      THEN TRY_CAST(s AS DOUBLE) END) AS v
  FROM items
), valid AS (
  SELECT request_id, v FROM nums
  WHERE len(it) = 6 AND list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND isfinite(x)))
), dist AS (
  SELECT request_id, j AS label,
         round(list_sum(list_transform(range(6), lambda a: (v[a + 1] - CASE WHEN a = j THEN 0.75 ELSE 0.25 END) ** 2)), 9) AS d
  FROM valid, range(6) t(j)
)
SELECT request_id, CAST(arg_min(label, (d, label)) AS INTEGER) AS label FROM dist GROUP BY request_id
