-- The clean, densely numbered flat catalog with detail cells as text ('' for null).
WITH parsed AS (
  SELECT row_no,
         list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
                        lambda f: CASE WHEN starts_with(f, '"')
                                  THEN replace(substring(f, 2, length(f) - 2), '""', '"')
                                  ELSE f END) AS f
  FROM ingredient_lines
  WHERE NOT regexp_full_match(line, '\s*')
    AND regexp_full_match(line || ',', '(?:("(?:[^"]|"")*"|[^",][^,]*|),)+')
)
SELECT row_number() OVER (ORDER BY p.row_no, d.line_no) - 1 AS index,
       p.row_no AS source_index, p.f[1] AS name, p.f[2:] AS ingredient,
       coalesce(d.attributes, '') AS course_cuisine, d.flavors AS flavor,
       d.images AS small_image, coalesce(d.rating, '') AS rating,
       coalesce(d.image_url, '') AS big_image, coalesce(d.amounts, '') AS ingredient_amount
FROM recipe_details d JOIN parsed p ON d.ref = CAST(p.row_no AS VARCHAR)
WHERE d.flavors IS NOT NULL AND d.flavors <> '' AND d.images IS NOT NULL AND d.images <> ''
