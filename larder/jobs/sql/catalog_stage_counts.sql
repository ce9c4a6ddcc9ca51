-- Rows left after each catalog cleaning step.
WITH parsed AS (
  SELECT row_no,
         NOT regexp_full_match(line, '\s*')
         AND regexp_full_match(line || ',', '(?:("(?:[^"]|"")*"|[^",][^,]*|),)+') AS ok
  FROM ingredient_lines
), joined AS (
  SELECT d.* FROM recipe_details d JOIN parsed p ON d.ref = CAST(p.row_no AS VARCHAR) AND p.ok
)
SELECT 'lines' AS stage, count(*) AS rows FROM parsed
UNION ALL SELECT 'parsed', count(*) FILTER (WHERE ok) FROM parsed
UNION ALL SELECT 'joined', count(*) FROM joined
UNION ALL SELECT 'has_flavor', count(*) FILTER (WHERE flavors IS NOT NULL AND flavors <> '') FROM joined
UNION ALL SELECT 'has_image', count(*) FILTER (WHERE flavors IS NOT NULL AND flavors <> ''
                                               AND images IS NOT NULL AND images <> '') FROM joined
