-- Count, total, max, mean and median of total spend per known deck.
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
r AS (
  SELECT split_part(Cabin, '/', 1) AS deck,
         coalesce(RoomService, 0) + coalesce(FoodCourt, 0) + coalesce(ShoppingMall, 0)
          + coalesce(Spa, 0) + coalesce(VRDeck, 0) AS t
  FROM p WHERE Cabin IS NOT NULL
)
SELECT deck, count(*) AS n, sum(t) AS total, max(t) AS max, avg(t) AS mean, quantile_cont(t, 0.5) AS median
FROM r GROUP BY deck
