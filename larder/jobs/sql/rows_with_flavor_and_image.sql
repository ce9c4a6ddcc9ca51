-- Joined detail rows that carry both a flavor cell and a thumbnail cell.
SELECT d.line_no, l.row_no
FROM recipe_details d
JOIN ingredient_lines l ON d.ref = CAST(l.row_no AS VARCHAR)
WHERE NOT regexp_full_match(l.line, '\s*')
  AND regexp_full_match(l.line || ',', '(?:("(?:[^"]|"")*"|[^",][^,]*|),)+')
  AND d.flavors IS NOT NULL AND d.flavors <> ''
  AND d.images IS NOT NULL AND d.images <> ''
