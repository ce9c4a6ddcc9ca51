-- Each user's current rating and favourite state per recipe.
WITH g AS (
  SELECT user_id, recipe_row,
         arg_max(stars, (given_at, feedback_id)) FILTER (WHERE stars BETWEEN 1 AND 5) AS stars,
         arg_max(favorite, (given_at, feedback_id)) FILTER (WHERE favorite IS NOT NULL) AS favorite,
         arg_max(given_at, (given_at, feedback_id)) FILTER (WHERE favorite IS NOT NULL) AS fav_at
  FROM recipe_feedback GROUP BY user_id, recipe_row
)
SELECT * FROM g WHERE stars IS NOT NULL OR favorite IS NOT NULL
