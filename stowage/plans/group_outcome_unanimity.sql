-- Share of multi-member groups whose members all have the same outcome.
WITH p AS (
  SELECT * FROM passengers_train
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
),
g AS (
  SELECT split_part(PassengerId, '_', 1) AS g, count(*) AS n,
         min(Transported::INT) = max(Transported::INT) AS same
  FROM p GROUP BY 1 HAVING count(*) >= 2
)
SELECT count(*) AS groups, count(*) FILTER (WHERE same) AS unanimous,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE same)) / count(*) END AS share
FROM g
