-- Detail rows joined to the parsed line whose row number their text key names.
WITH marked AS (
  SELECT row_no, line,
         CASE WHEN regexp_full_match(line, '\s*') THEN 'blank'
              WHEN regexp_full_match(line || ',', '(?:("(?:[^"]|"")*"|[^",][^,]*|),)+') THEN 'ok'
              ELSE 'bad_quote' END AS status
  FROM ingredient_lines
), parsed AS (
  SELECT row_no,
         list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
                        lambda f: CASE WHEN starts_with(f, '"')
                                  THEN replace(substring(f, 2, length(f) - 2), '""', '"')
                                  ELSE f END) AS f
  FROM marked WHERE status = 'ok'
)
SELECT d.line_no, p.row_no, p.f[1] AS name, p.f[2:] AS ingredient,
       d.attributes, d.flavors, d.images, d.rating, d.image_url, d.amounts
FROM recipe_details d JOIN parsed p ON d.ref = CAST(p.row_no AS VARCHAR)
