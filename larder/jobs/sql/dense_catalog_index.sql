-- Cleaned catalog rows numbered 0..N-1 by (row_no, line_no).
SELECT row_number() OVER (ORDER BY l.row_no, d.line_no) - 1 AS index,
       l.row_no AS source_index, d.line_no
FROM recipe_details d
JOIN ingredient_lines l ON d.ref = CAST(l.row_no AS VARCHAR)
WHERE NOT regexp_full_match(l.line, '\s*')
  AND regexp_full_match(l.line || ',', '(?:("(?:[^"]|"")*"|[^",][^,]*|),)+')
  AND d.flavors IS NOT NULL AND d.flavors <> ''
  AND d.images IS NOT NULL AND d.images <> ''
