-- Missing bills of awake passengers aged 12 or less become 0.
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
f AS (SELECT *, coalesce(NOT CryoSleep AND Age <= 12, false) AS hit FROM p)
SELECT PassengerId,
       CASE WHEN hit THEN coalesce(RoomService, 0) ELSE RoomService END AS RoomService,
       CASE WHEN hit THEN coalesce(FoodCourt, 0) ELSE FoodCourt END AS FoodCourt,
       CASE WHEN hit THEN coalesce(ShoppingMall, 0) ELSE ShoppingMall END AS ShoppingMall,
       CASE WHEN hit THEN coalesce(Spa, 0) ELSE Spa END AS Spa,
       CASE WHEN hit THEN coalesce(VRDeck, 0) ELSE VRDeck END AS VRDeck
FROM f
