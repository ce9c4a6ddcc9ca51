-- The whole-number closest_cluster of each scoring reply's first prediction.
WITH v AS (
  SELECT request_id,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.predictions[0].closest_cluster') END AS cc
  FROM score_replies
)
SELECT request_id,
       CASE WHEN json_type(cc) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             AND CAST(cc AS DOUBLE) = floor(CAST(cc AS DOUBLE))
             AND abs(CAST(cc AS DOUBLE)) < 2147483648
            THEN CAST(CAST(cc AS DOUBLE) AS INTEGER) END AS label
FROM v
