-- The union of the clean lower-case terms of every vocabulary file.
SELECT DISTINCT lower(regexp_replace(piece, '^\s+|\s+$', '', 'g')) AS term
FROM (SELECT unnest(string_split(body, ',')) AS piece FROM vocab_files)
WHERE lower(regexp_replace(piece, '^\s+|\s+$', '', 'g')) <> ''
