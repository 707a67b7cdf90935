-- 70 equal-width bins per variable and outcome over the segment's own range.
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
  SELECT 'Age' AS variable, Transported AS segment, Age AS x FROM p
  UNION ALL SELECT 'RoomService', Transported, RoomService FROM p
  UNION ALL SELECT 'FoodCourt', Transported, FoodCourt FROM p
  UNION ALL SELECT 'ShoppingMall', Transported, ShoppingMall FROM p
  UNION ALL SELECT 'Spa', Transported, Spa FROM p
  UNION ALL SELECT 'VRDeck', Transported, VRDeck FROM p
),
v AS (SELECT * FROM long WHERE x IS NOT NULL),
r AS (
  SELECT variable, segment,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v GROUP BY ALL
)
SELECT variable, segment, least(floor((x - lo) / ((hi - lo) / 70)) + 1, 70)::INT AS bin, lo, hi, count(*) AS n
FROM v JOIN r USING (variable, segment) GROUP BY ALL
