-- ln(1 + x) of each amount and of the total (missing as 0 in the total).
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
)
SELECT PassengerId, ln(1 + RoomService) AS LogRoomService, ln(1 + FoodCourt) AS LogFoodCourt,
       ln(1 + ShoppingMall) AS LogShoppingMall, ln(1 + Spa) AS LogSpa, ln(1 + VRDeck) AS LogVRDeck,
       ln(1 + coalesce(RoomService, 0) + coalesce(FoodCourt, 0) + coalesce(ShoppingMall, 0)
          + coalesce(Spa, 0) + coalesce(VRDeck, 0)) AS LogTotalExp
FROM p
