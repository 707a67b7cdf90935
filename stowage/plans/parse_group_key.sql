-- Group number, position (every '0' removed) and group size (highest position per group number).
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
  SELECT PassengerId, TRY_CAST(split_part(PassengerId, '_', 1) AS BIGINT) AS GroupID,
         TRY_CAST(replace(string_split(PassengerId, '_')[-1], '0', '') AS BIGINT) AS GroupPos
  FROM p
)
SELECT PassengerId, GroupID, GroupPos, max(GroupPos) OVER (PARTITION BY GroupID) AS GroupSize FROM k
