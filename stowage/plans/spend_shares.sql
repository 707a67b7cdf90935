-- Each amenity's total and share of all spending, ranked from the largest.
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
t AS (
  SELECT 'RoomService' AS "column", sum(coalesce(RoomService, 0)) AS total FROM p
  UNION ALL SELECT 'FoodCourt', sum(coalesce(FoodCourt, 0)) FROM p
  UNION ALL SELECT 'ShoppingMall', sum(coalesce(ShoppingMall, 0)) FROM p
  UNION ALL SELECT 'Spa', sum(coalesce(Spa, 0)) FROM p
  UNION ALL SELECT 'VRDeck', sum(coalesce(VRDeck, 0)) FROM p
)
SELECT "column", total, total / sum(total) OVER () AS share,
       row_number() OVER (ORDER BY total DESC, "column")::INT AS rank
FROM t
