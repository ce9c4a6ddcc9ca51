-- The clean lower-case terms of vocabulary file 3.
SELECT DISTINCT lower(regexp_replace(piece, '^\s+|\s+$', '', 'g')) AS term
FROM (SELECT unnest(string_split(body, ',')) AS piece FROM vocab_files WHERE file_id = 3)
WHERE lower(regexp_replace(piece, '^\s+|\s+$', '', 'g')) <> ''
