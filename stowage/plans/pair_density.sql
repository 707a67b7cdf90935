-- 20x20 binned joint counts of every numeric pair per outcome (raw scale).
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
r AS (SELECT min(Age) AS lo_Age, max(Age) AS hi_Age, min(RoomService) AS lo_RoomService, max(RoomService) AS hi_RoomService, min(FoodCourt) AS lo_FoodCourt, max(FoodCourt) AS hi_FoodCourt, min(ShoppingMall) AS lo_ShoppingMall, max(ShoppingMall) AS hi_ShoppingMall, min(Spa) AS lo_Spa, max(Spa) AS hi_Spa, min(VRDeck) AS lo_VRDeck, max(VRDeck) AS hi_VRDeck FROM p),
b AS (SELECT Transported, CASE WHEN Age IS NULL THEN NULL WHEN lo_Age = hi_Age THEN 1 ELSE least(floor((Age - lo_Age) / ((hi_Age - lo_Age) / 20)) + 1, 20) END::INT AS Age, CASE WHEN RoomService IS NULL THEN NULL WHEN lo_RoomService = hi_RoomService THEN 1 ELSE least(floor((RoomService - lo_RoomService) / ((hi_RoomService - lo_RoomService) / 20)) + 1, 20) END::INT AS RoomService, CASE WHEN FoodCourt IS NULL THEN NULL WHEN lo_FoodCourt = hi_FoodCourt THEN 1 ELSE least(floor((FoodCourt - lo_FoodCourt) / ((hi_FoodCourt - lo_FoodCourt) / 20)) + 1, 20) END::INT AS FoodCourt, CASE WHEN ShoppingMall IS NULL THEN NULL WHEN lo_ShoppingMall = hi_ShoppingMall THEN 1 ELSE least(floor((ShoppingMall - lo_ShoppingMall) / ((hi_ShoppingMall - lo_ShoppingMall) / 20)) + 1, 20) END::INT AS ShoppingMall, CASE WHEN Spa IS NULL THEN NULL WHEN lo_Spa = hi_Spa THEN 1 ELSE least(floor((Spa - lo_Spa) / ((hi_Spa - lo_Spa) / 20)) + 1, 20) END::INT AS Spa, CASE WHEN VRDeck IS NULL THEN NULL WHEN lo_VRDeck = hi_VRDeck THEN 1 ELSE least(floor((VRDeck - lo_VRDeck) / ((hi_VRDeck - lo_VRDeck) / 20)) + 1, 20) END::INT AS VRDeck FROM p, r),
long AS (
  SELECT 'Age' AS x_var, 'RoomService' AS y_var, Transported, Age AS x_bin, RoomService AS y_bin FROM b
  UNION ALL SELECT 'Age' AS x_var, 'FoodCourt' AS y_var, Transported, Age AS x_bin, FoodCourt AS y_bin FROM b
  UNION ALL SELECT 'Age' AS x_var, 'ShoppingMall' AS y_var, Transported, Age AS x_bin, ShoppingMall AS y_bin FROM b
  UNION ALL SELECT 'Age' AS x_var, 'Spa' AS y_var, Transported, Age AS x_bin, Spa AS y_bin FROM b
  UNION ALL SELECT 'Age' AS x_var, 'VRDeck' AS y_var, Transported, Age AS x_bin, VRDeck AS y_bin FROM b
  UNION ALL SELECT 'RoomService' AS x_var, 'FoodCourt' AS y_var, Transported, RoomService AS x_bin, FoodCourt AS y_bin FROM b
  UNION ALL SELECT 'RoomService' AS x_var, 'ShoppingMall' AS y_var, Transported, RoomService AS x_bin, ShoppingMall AS y_bin FROM b
  UNION ALL SELECT 'RoomService' AS x_var, 'Spa' AS y_var, Transported, RoomService AS x_bin, Spa AS y_bin FROM b
  UNION ALL SELECT 'RoomService' AS x_var, 'VRDeck' AS y_var, Transported, RoomService AS x_bin, VRDeck AS y_bin FROM b
  UNION ALL SELECT 'FoodCourt' AS x_var, 'ShoppingMall' AS y_var, Transported, FoodCourt AS x_bin, ShoppingMall AS y_bin FROM b
  UNION ALL SELECT 'FoodCourt' AS x_var, 'Spa' AS y_var, Transported, FoodCourt AS x_bin, Spa AS y_bin FROM b
  UNION ALL SELECT 'FoodCourt' AS x_var, 'VRDeck' AS y_var, Transported, FoodCourt AS x_bin, VRDeck AS y_bin FROM b
  UNION ALL SELECT 'ShoppingMall' AS x_var, 'Spa' AS y_var, Transported, ShoppingMall AS x_bin, Spa AS y_bin FROM b
  UNION ALL SELECT 'ShoppingMall' AS x_var, 'VRDeck' AS y_var, Transported, ShoppingMall AS x_bin, VRDeck AS y_bin FROM b
  UNION ALL SELECT 'Spa' AS x_var, 'VRDeck' AS y_var, Transported, Spa AS x_bin, VRDeck AS y_bin FROM b
)
SELECT x_var, y_var, Transported, x_bin, y_bin, count(*) AS n FROM long
WHERE x_bin IS NOT NULL AND y_bin IS NOT NULL GROUP BY ALL
