-- Each photo's labels at confidence >= 70, at most 123 by confidence then position.
WITH photos AS (SELECT DISTINCT ON (bucket, object_key) bucket, object_key, labels FROM image_labels),
entries AS (
  SELECT bucket, object_key, CAST(generate_subscripts(labels, 1) - 1 AS INTEGER) AS pos,
         unnest(labels) AS e
  FROM photos
), kept AS (
  SELECT bucket, object_key, pos, e.name AS name, e.confidence AS confidence,
         row_number() OVER (PARTITION BY bucket, object_key ORDER BY e.confidence DESC, pos) AS rn
  FROM entries WHERE e.confidence >= 70
)
SELECT bucket, object_key, pos, name, confidence FROM kept WHERE rn <= 123
