-- Each amenity's share of its deck's spending, awake passengers, deck T left out.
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
s AS (
  SELECT split_part(Cabin, '/', 1) AS deck, sum(coalesce(RoomService, 0)) AS RoomService,
         sum(coalesce(FoodCourt, 0)) AS FoodCourt, sum(coalesce(ShoppingMall, 0)) AS ShoppingMall,
         sum(coalesce(Spa, 0)) AS Spa, sum(coalesce(VRDeck, 0)) AS VRDeck
  FROM p WHERE NOT CryoSleep AND Cabin IS NOT NULL AND split_part(Cabin, '/', 1) <> 'T'
  GROUP BY 1
),
t AS (SELECT *, RoomService + FoodCourt + ShoppingMall + Spa + VRDeck AS all5 FROM s),
long AS (
  SELECT deck, 'RoomService' AS "column", RoomService AS v, all5 FROM t
  UNION ALL SELECT deck, 'FoodCourt', FoodCourt, all5 FROM t
  UNION ALL SELECT deck, 'ShoppingMall', ShoppingMall, all5 FROM t
  UNION ALL SELECT deck, 'Spa', Spa, all5 FROM t
  UNION ALL SELECT deck, 'VRDeck', VRDeck, all5 FROM t
)
SELECT deck, "column", CASE WHEN all5 <> 0 THEN v / all5 END AS share FROM long
