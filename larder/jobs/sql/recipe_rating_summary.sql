-- Count and half-up one-decimal average of each recipe's current user ratings.
WITH cur AS (
  SELECT user_id, recipe_row, arg_max(stars, (given_at, feedback_id)) AS stars
  FROM recipe_feedback WHERE stars BETWEEN 1 AND 5 GROUP BY user_id, recipe_row
)
SELECT recipe_row, count(*) AS n,
       CAST(floor((20 * sum(stars) + count(*)) / (2 * count(*))) / 10 AS DECIMAL(2, 1)) AS avg_rating
FROM cur GROUP BY recipe_row
