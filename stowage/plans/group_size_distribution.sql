-- Groups per size (distinct passengers) and the share of passengers in groups of that size.
WITH p AS (
  SELECT DISTINCT PassengerId FROM passengers_train
),
g AS (SELECT split_part(PassengerId, '_', 1) AS g, count(*) AS size FROM p GROUP BY 1)
SELECT size, count(*) AS groups, count(*) * size AS passengers,
       count(*) * size / (SELECT count(*) FROM p) AS share_passengers
FROM g GROUP BY size
