-- Each ingredient line split as one CSV record: name, ordered ingredients, status.
WITH marked AS (
  SELECT row_no, line,
         CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
              WHEN regexp_full_match(line || ',', '(?:("(?:[^"]|"")*"|[^",][^,]*|),)+') THEN 'ok'
              ELSE 'bad_quote' END AS status
  FROM ingredient_lines
), fields AS (
  SELECT row_no, status,
         CASE WHEN status = 'ok' THEN
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
                          lambda f: CASE WHEN starts_with(f, '"')
                                    THEN replace(substring(f, 2, length(f) - 2), '""', '"')
                                    ELSE f END)
         END AS f
  FROM marked
)
SELECT row_no, f[1] AS name,
       CASE WHEN f IS NULL THEN NULL ELSE f[2:] END AS ingredient,
       status
FROM fields
