-- Missing bills: group mean for multi-member groups, then the deck median for lone travellers.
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
  SELECT *, split_part(PassengerId, '_', 1) AS g, split_part(Cabin, '/', 1) AS deck,
         max(TRY_CAST(replace(string_split(PassengerId, '_')[-1], '0', '') AS BIGINT))
           OVER (PARTITION BY split_part(PassengerId, '_', 1)) AS size
  FROM p
),
gs AS (
  SELECT g, avg(RoomService) AS s_rs, avg(FoodCourt) AS s_fc, avg(ShoppingMall) AS s_sm,
         avg(Spa) AS s_spa, avg(VRDeck) AS s_vr
  FROM r GROUP BY g
),
s1 AS (
  SELECT PassengerId, deck, size,
         CASE WHEN size > 1 THEN coalesce(RoomService, s_rs) ELSE RoomService END AS RoomService,
         CASE WHEN size > 1 THEN coalesce(FoodCourt, s_fc) ELSE FoodCourt END AS FoodCourt,
         CASE WHEN size > 1 THEN coalesce(ShoppingMall, s_sm) ELSE ShoppingMall END AS ShoppingMall,
         CASE WHEN size > 1 THEN coalesce(Spa, s_spa) ELSE Spa END AS Spa,
         CASE WHEN size > 1 THEN coalesce(VRDeck, s_vr) ELSE VRDeck END AS VRDeck
  FROM r JOIN gs USING (g)
),
ds AS (
  SELECT deck, quantile_cont(RoomService, 0.5) AS d_rs, quantile_cont(FoodCourt, 0.5) AS d_fc,
         quantile_cont(ShoppingMall, 0.5) AS d_sm, quantile_cont(Spa, 0.5) AS d_spa, quantile_cont(VRDeck, 0.5) AS d_vr
  FROM s1 WHERE deck IS NOT NULL GROUP BY deck
)
SELECT PassengerId,
       CASE WHEN size = 1 THEN coalesce(RoomService, d_rs) ELSE RoomService END AS RoomService,
       CASE WHEN size = 1 THEN coalesce(FoodCourt, d_fc) ELSE FoodCourt END AS FoodCourt,
       CASE WHEN size = 1 THEN coalesce(ShoppingMall, d_sm) ELSE ShoppingMall END AS ShoppingMall,
       CASE WHEN size = 1 THEN coalesce(Spa, d_spa) ELSE Spa END AS Spa,
       CASE WHEN size = 1 THEN coalesce(VRDeck, d_vr) ELSE VRDeck END AS VRDeck
FROM s1 LEFT JOIN ds USING (deck)
