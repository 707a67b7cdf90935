-- Decks ordered by mean total spend, with their transported rate.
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
d AS (
  SELECT split_part(Cabin, '/', 1) AS deck,
         avg(coalesce(RoomService, 0) + coalesce(FoodCourt, 0) + coalesce(ShoppingMall, 0)
             + coalesce(Spa, 0) + coalesce(VRDeck, 0)) AS mean_spend,
         avg(Transported::DOUBLE) AS rate
  FROM p WHERE Cabin IS NOT NULL GROUP BY 1
)
SELECT deck, row_number() OVER (ORDER BY mean_spend, deck)::INT AS position, mean_spend, rate FROM d
