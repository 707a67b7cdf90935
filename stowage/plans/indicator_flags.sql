-- NoExpenses: total 0. Alone: the group's highest position is 1.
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
k AS (
  SELECT PassengerId, split_part(PassengerId, '_', 1) AS g,
         TRY_CAST(replace(string_split(PassengerId, '_')[-1], '0', '') AS BIGINT) AS pos,
         coalesce(RoomService, 0) + coalesce(FoodCourt, 0) + coalesce(ShoppingMall, 0)
          + coalesce(Spa, 0) + coalesce(VRDeck, 0) AS total
  FROM p
)
SELECT PassengerId, total = 0 AS NoExpenses, max(pos) OVER (PARTITION BY g) = 1 AS Alone FROM k
