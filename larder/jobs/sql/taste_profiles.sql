-- One taste vector (stars / 6) per user who answered all six axes.
WITH a AS (
  SELECT user_id, lower(regexp_replace(axis, '^\s+|\s+$', '', 'g')) AS ax, stars, answered_at, answer_id
  FROM star_answers WHERE stars BETWEEN 1 AND 6
), latest AS (
  SELECT user_id, ax, arg_max(stars, (answered_at, answer_id)) AS stars
  FROM a WHERE ax IN ('sweet', 'meaty', 'salty', 'bitter', 'sour', 'piquant')
  GROUP BY user_id, ax
), per_user AS (
  SELECT user_id,
         max(stars) FILTER (WHERE ax = 'sweet') AS s1, max(stars) FILTER (WHERE ax = 'meaty') AS s2,
         max(stars) FILTER (WHERE ax = 'salty') AS s3, max(stars) FILTER (WHERE ax = 'bitter') AS s4,
         max(stars) FILTER (WHERE ax = 'sour') AS s5, max(stars) FILTER (WHERE ax = 'piquant') AS s6
  FROM latest GROUP BY user_id
)
SELECT user_id, [s1 / 6.0, s2 / 6.0, s3 / 6.0, s4 / 6.0, s5 / 6.0, s6 / 6.0] AS features
FROM per_user
WHERE s1 IS NOT NULL AND s2 IS NOT NULL AND s3 IS NOT NULL AND s4 IS NOT NULL
  AND s5 IS NOT NULL AND s6 IS NOT NULL
