-- Count, mean, sample deviation, min, interpolated quartiles and max of each numeric column.
WITH p AS (
  SELECT * REPLACE (
    CASE WHEN isnan(Age) THEN NULL ELSE Age END AS Age,
    CASE WHEN isnan(RoomService) THEN NULL ELSE RoomService END AS RoomService,
    CASE WHEN isnan(FoodCourt) THEN NULL ELSE FoodCourt END AS FoodCourt,
    CASE WHEN isnan(ShoppingMall) THEN NULL ELSE ShoppingMall END AS ShoppingMall,
    CASE WHEN isnan(Spa) THEN NULL ELSE Spa END AS Spa,
    CASE WHEN isnan(VRDeck) THEN NULL ELSE VRDeck END AS VRDeck)
  FROM passengers_train
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
),
long AS (
  SELECT 'Age' AS "column", Age AS v FROM p
  UNION ALL SELECT 'RoomService', RoomService FROM p
  UNION ALL SELECT 'FoodCourt', FoodCourt FROM p
  UNION ALL SELECT 'ShoppingMall', ShoppingMall FROM p
  UNION ALL SELECT 'Spa', Spa FROM p
  UNION ALL SELECT 'VRDeck', VRDeck FROM p
)
SELECT "column", count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM long GROUP BY "column"
