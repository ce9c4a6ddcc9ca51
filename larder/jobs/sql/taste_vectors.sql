-- Each distinct taste request's payload as six numbers, or invalid.
WITH req AS (SELECT DISTINCT ON (request_id) request_id, user_id, payload FROM taste_requests),
items AS (
  SELECT request_id, user_id,
         list_transform(string_split(payload, ','), lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')) AS it
  FROM req
), nums AS (
  SELECT request_id, user_id, it,
         list_transform(it, lambda s: CASE WHEN regexp_full_match(s, '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
                                      THEN TRY_CAST(s AS DOUBLE) END) AS v
  FROM items
), checked AS (
  SELECT request_id, user_id, v,
         coalesce(len(it) = 6 AND list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND isfinite(x))), false) AS valid
  FROM nums
)
SELECT request_id, user_id, CASE WHEN valid THEN v END AS features, valid FROM checked
