-- Missing bills take the deck mean of that bill.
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
d AS (SELECT *, split_part(Cabin, '/', 1) AS deck FROM p),
s AS (
  SELECT deck, avg(RoomService) AS s_rs, avg(FoodCourt) AS s_fc, avg(ShoppingMall) AS s_sm,
         avg(Spa) AS s_spa, avg(VRDeck) AS s_vr
  FROM d WHERE deck IS NOT NULL GROUP BY deck
)
SELECT PassengerId, coalesce(RoomService, s_rs) AS RoomService, coalesce(FoodCourt, s_fc) AS FoodCourt,
       coalesce(ShoppingMall, s_sm) AS ShoppingMall, coalesce(Spa, s_spa) AS Spa, coalesce(VRDeck, s_vr) AS VRDeck
FROM d LEFT JOIN s USING (deck)
