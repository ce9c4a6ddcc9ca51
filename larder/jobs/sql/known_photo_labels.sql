-- Confident labels whose lower-cased name is a vocabulary term.
WITH vocab AS (
  SELECT DISTINCT lower(regexp_replace(piece, '^\s+|\s+$', '', 'g')) AS term
  FROM (SELECT unnest(string_split(body, ',')) AS piece FROM vocab_files)
), photos AS (SELECT DISTINCT ON (bucket, object_key) bucket, object_key, labels FROM image_labels),
entries AS (
  SELECT bucket, object_key, CAST(generate_subscripts(labels, 1) - 1 AS INTEGER) AS pos,
         unnest(labels) AS e
  FROM photos
), kept AS (
  SELECT bucket, object_key, pos, e.name AS name,
         row_number() OVER (PARTITION BY bucket, object_key ORDER BY e.confidence DESC, pos) AS rn
  FROM entries WHERE e.confidence >= 70
)
SELECT bucket, object_key, pos, lower(name) AS term
FROM kept WHERE rn <= 123 AND lower(name) IN (SELECT term FROM vocab WHERE term <> '')
