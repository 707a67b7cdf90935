-- Per deck: awake passengers, share spending nothing, and that share among adults.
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
         coalesce(RoomService, 0) = 0 AND coalesce(FoodCourt, 0) = 0 AND coalesce(ShoppingMall, 0) = 0
           AND coalesce(Spa, 0) = 0 AND coalesce(VRDeck, 0) = 0 AS none,
         coalesce(Age >= 18, false) AS adult
  FROM p WHERE NOT CryoSleep AND Cabin IS NOT NULL
)
SELECT deck, count(*) AS awake, (count(*) FILTER (WHERE none)) / count(*) AS rate_all,
       CASE WHEN count(*) FILTER (WHERE adult) > 0 THEN
         (count(*) FILTER (WHERE none AND adult)) / count(*) FILTER (WHERE adult) END AS rate_adult
FROM r GROUP BY deck
