-- Missing cells per rule target and how many of them each fill rule would fill.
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
SELECT 'sleep_zero_spend' AS rule, 'RoomService' AS "column", count(*) FILTER (WHERE RoomService IS NULL) AS missing, count(*) FILTER (WHERE RoomService IS NULL AND coalesce(CryoSleep, false)) AS fillable FROM p
UNION ALL SELECT 'sleep_zero_spend' AS rule, 'FoodCourt' AS "column", count(*) FILTER (WHERE FoodCourt IS NULL) AS missing, count(*) FILTER (WHERE FoodCourt IS NULL AND coalesce(CryoSleep, false)) AS fillable FROM p
UNION ALL SELECT 'sleep_zero_spend' AS rule, 'ShoppingMall' AS "column", count(*) FILTER (WHERE ShoppingMall IS NULL) AS missing, count(*) FILTER (WHERE ShoppingMall IS NULL AND coalesce(CryoSleep, false)) AS fillable FROM p
UNION ALL SELECT 'sleep_zero_spend' AS rule, 'Spa' AS "column", count(*) FILTER (WHERE Spa IS NULL) AS missing, count(*) FILTER (WHERE Spa IS NULL AND coalesce(CryoSleep, false)) AS fillable FROM p
UNION ALL SELECT 'sleep_zero_spend' AS rule, 'VRDeck' AS "column", count(*) FILTER (WHERE VRDeck IS NULL) AS missing, count(*) FILTER (WHERE VRDeck IS NULL AND coalesce(CryoSleep, false)) AS fillable FROM p
UNION ALL SELECT 'spend_awake' AS rule, 'CryoSleep' AS "column", count(*) FILTER (WHERE CryoSleep IS NULL) AS missing, count(*) FILTER (WHERE CryoSleep IS NULL AND coalesce((RoomService > 0 OR FoodCourt > 0 OR ShoppingMall > 0 OR Spa > 0 OR VRDeck > 0), false)) AS fillable FROM p
UNION ALL SELECT 'deck_g_earth' AS rule, 'HomePlanet' AS "column", count(*) FILTER (WHERE HomePlanet IS NULL) AS missing, count(*) FILTER (WHERE HomePlanet IS NULL AND coalesce(split_part(Cabin, '/', 1) = 'G', false)) AS fillable FROM p
UNION ALL SELECT 'deck_abc_europa' AS rule, 'HomePlanet' AS "column", count(*) FILTER (WHERE HomePlanet IS NULL) AS missing, count(*) FILTER (WHERE HomePlanet IS NULL AND coalesce(split_part(Cabin, '/', 1) IN ('A', 'B', 'C'), false)) AS fillable FROM p
UNION ALL SELECT 'deck_g_not_vip' AS rule, 'VIP' AS "column", count(*) FILTER (WHERE VIP IS NULL) AS missing, count(*) FILTER (WHERE VIP IS NULL AND coalesce(split_part(Cabin, '/', 1) = 'G', false)) AS fillable FROM p
UNION ALL SELECT 'child_awake' AS rule, 'CryoSleep' AS "column", count(*) FILTER (WHERE CryoSleep IS NULL) AS missing, count(*) FILTER (WHERE CryoSleep IS NULL AND coalesce(Age <= 12, false)) AS fillable FROM p
