-- Pairwise-complete Pearson correlation of numeric and boolean columns, strict lower triangle.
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
x AS (SELECT CryoSleep::DOUBLE AS CryoSleep, Age, VIP::DOUBLE AS VIP, RoomService, FoodCourt, ShoppingMall, Spa, VRDeck, Transported::DOUBLE AS Transported FROM p),
s AS (
  SELECT 'Age' AS a, 'CryoSleep' AS b, regr_count(x.Age, x.CryoSleep)::BIGINT AS n, regr_sxy(x.Age, x.CryoSleep) AS sxy, regr_sxx(x.Age, x.CryoSleep) AS sxx, regr_syy(x.Age, x.CryoSleep) AS syy FROM x
  UNION ALL SELECT 'VIP' AS a, 'CryoSleep' AS b, regr_count(x.VIP, x.CryoSleep)::BIGINT AS n, regr_sxy(x.VIP, x.CryoSleep) AS sxy, regr_sxx(x.VIP, x.CryoSleep) AS sxx, regr_syy(x.VIP, x.CryoSleep) AS syy FROM x
  UNION ALL SELECT 'VIP' AS a, 'Age' AS b, regr_count(x.VIP, x.Age)::BIGINT AS n, regr_sxy(x.VIP, x.Age) AS sxy, regr_sxx(x.VIP, x.Age) AS sxx, regr_syy(x.VIP, x.Age) AS syy FROM x
  UNION ALL SELECT 'RoomService' AS a, 'CryoSleep' AS b, regr_count(x.RoomService, x.CryoSleep)::BIGINT AS n, regr_sxy(x.RoomService, x.CryoSleep) AS sxy, regr_sxx(x.RoomService, x.CryoSleep) AS sxx, regr_syy(x.RoomService, x.CryoSleep) AS syy FROM x
  UNION ALL SELECT 'RoomService' AS a, 'Age' AS b, regr_count(x.RoomService, x.Age)::BIGINT AS n, regr_sxy(x.RoomService, x.Age) AS sxy, regr_sxx(x.RoomService, x.Age) AS sxx, regr_syy(x.RoomService, x.Age) AS syy FROM x
  UNION ALL SELECT 'RoomService' AS a, 'VIP' AS b, regr_count(x.RoomService, x.VIP)::BIGINT AS n, regr_sxy(x.RoomService, x.VIP) AS sxy, regr_sxx(x.RoomService, x.VIP) AS sxx, regr_syy(x.RoomService, x.VIP) AS syy FROM x
  UNION ALL SELECT 'FoodCourt' AS a, 'CryoSleep' AS b, regr_count(x.FoodCourt, x.CryoSleep)::BIGINT AS n, regr_sxy(x.FoodCourt, x.CryoSleep) AS sxy, regr_sxx(x.FoodCourt, x.CryoSleep) AS sxx, regr_syy(x.FoodCourt, x.CryoSleep) AS syy FROM x
  UNION ALL SELECT 'FoodCourt' AS a, 'Age' AS b, regr_count(x.FoodCourt, x.Age)::BIGINT AS n, regr_sxy(x.FoodCourt, x.Age) AS sxy, regr_sxx(x.FoodCourt, x.Age) AS sxx, regr_syy(x.FoodCourt, x.Age) AS syy FROM x
  UNION ALL SELECT 'FoodCourt' AS a, 'VIP' AS b, regr_count(x.FoodCourt, x.VIP)::BIGINT AS n, regr_sxy(x.FoodCourt, x.VIP) AS sxy, regr_sxx(x.FoodCourt, x.VIP) AS sxx, regr_syy(x.FoodCourt, x.VIP) AS syy FROM x
  UNION ALL SELECT 'FoodCourt' AS a, 'RoomService' AS b, regr_count(x.FoodCourt, x.RoomService)::BIGINT AS n, regr_sxy(x.FoodCourt, x.RoomService) AS sxy, regr_sxx(x.FoodCourt, x.RoomService) AS sxx, regr_syy(x.FoodCourt, x.RoomService) AS syy FROM x
  UNION ALL SELECT 'ShoppingMall' AS a, 'CryoSleep' AS b, regr_count(x.ShoppingMall, x.CryoSleep)::BIGINT AS n, regr_sxy(x.ShoppingMall, x.CryoSleep) AS sxy, regr_sxx(x.ShoppingMall, x.CryoSleep) AS sxx, regr_syy(x.ShoppingMall, x.CryoSleep) AS syy FROM x
  UNION ALL SELECT 'ShoppingMall' AS a, 'Age' AS b, regr_count(x.ShoppingMall, x.Age)::BIGINT AS n, regr_sxy(x.ShoppingMall, x.Age) AS sxy, regr_sxx(x.ShoppingMall, x.Age) AS sxx, regr_syy(x.ShoppingMall, x.Age) AS syy FROM x
  UNION ALL SELECT 'ShoppingMall' AS a, 'VIP' AS b, regr_count(x.ShoppingMall, x.VIP)::BIGINT AS n, regr_sxy(x.ShoppingMall, x.VIP) AS sxy, regr_sxx(x.ShoppingMall, x.VIP) AS sxx, regr_syy(x.ShoppingMall, x.VIP) AS syy FROM x
  UNION ALL SELECT 'ShoppingMall' AS a, 'RoomService' AS b, regr_count(x.ShoppingMall, x.RoomService)::BIGINT AS n, regr_sxy(x.ShoppingMall, x.RoomService) AS sxy, regr_sxx(x.ShoppingMall, x.RoomService) AS sxx, regr_syy(x.ShoppingMall, x.RoomService) AS syy FROM x
  UNION ALL SELECT 'ShoppingMall' AS a, 'FoodCourt' AS b, regr_count(x.ShoppingMall, x.FoodCourt)::BIGINT AS n, regr_sxy(x.ShoppingMall, x.FoodCourt) AS sxy, regr_sxx(x.ShoppingMall, x.FoodCourt) AS sxx, regr_syy(x.ShoppingMall, x.FoodCourt) AS syy FROM x
  UNION ALL SELECT 'Spa' AS a, 'CryoSleep' AS b, regr_count(x.Spa, x.CryoSleep)::BIGINT AS n, regr_sxy(x.Spa, x.CryoSleep) AS sxy, regr_sxx(x.Spa, x.CryoSleep) AS sxx, regr_syy(x.Spa, x.CryoSleep) AS syy FROM x
  UNION ALL SELECT 'Spa' AS a, 'Age' AS b, regr_count(x.Spa, x.Age)::BIGINT AS n, regr_sxy(x.Spa, x.Age) AS sxy, regr_sxx(x.Spa, x.Age) AS sxx, regr_syy(x.Spa, x.Age) AS syy FROM x
  UNION ALL SELECT 'Spa' AS a, 'VIP' AS b, regr_count(x.Spa, x.VIP)::BIGINT AS n, regr_sxy(x.Spa, x.VIP) AS sxy, regr_sxx(x.Spa, x.VIP) AS sxx, regr_syy(x.Spa, x.VIP) AS syy FROM x
  UNION ALL SELECT 'Spa' AS a, 'RoomService' AS b, regr_count(x.Spa, x.RoomService)::BIGINT AS n, regr_sxy(x.Spa, x.RoomService) AS sxy, regr_sxx(x.Spa, x.RoomService) AS sxx, regr_syy(x.Spa, x.RoomService) AS syy FROM x
  UNION ALL SELECT 'Spa' AS a, 'FoodCourt' AS b, regr_count(x.Spa, x.FoodCourt)::BIGINT AS n, regr_sxy(x.Spa, x.FoodCourt) AS sxy, regr_sxx(x.Spa, x.FoodCourt) AS sxx, regr_syy(x.Spa, x.FoodCourt) AS syy FROM x
  UNION ALL SELECT 'Spa' AS a, 'ShoppingMall' AS b, regr_count(x.Spa, x.ShoppingMall)::BIGINT AS n, regr_sxy(x.Spa, x.ShoppingMall) AS sxy, regr_sxx(x.Spa, x.ShoppingMall) AS sxx, regr_syy(x.Spa, x.ShoppingMall) AS syy FROM x
  UNION ALL SELECT 'VRDeck' AS a, 'CryoSleep' AS b, regr_count(x.VRDeck, x.CryoSleep)::BIGINT AS n, regr_sxy(x.VRDeck, x.CryoSleep) AS sxy, regr_sxx(x.VRDeck, x.CryoSleep) AS sxx, regr_syy(x.VRDeck, x.CryoSleep) AS syy FROM x
  UNION ALL SELECT 'VRDeck' AS a, 'Age' AS b, regr_count(x.VRDeck, x.Age)::BIGINT AS n, regr_sxy(x.VRDeck, x.Age) AS sxy, regr_sxx(x.VRDeck, x.Age) AS sxx, regr_syy(x.VRDeck, x.Age) AS syy FROM x
  UNION ALL SELECT 'VRDeck' AS a, 'VIP' AS b, regr_count(x.VRDeck, x.VIP)::BIGINT AS n, regr_sxy(x.VRDeck, x.VIP) AS sxy, regr_sxx(x.VRDeck, x.VIP) AS sxx, regr_syy(x.VRDeck, x.VIP) AS syy FROM x
  UNION ALL SELECT 'VRDeck' AS a, 'RoomService' AS b, regr_count(x.VRDeck, x.RoomService)::BIGINT AS n, regr_sxy(x.VRDeck, x.RoomService) AS sxy, regr_sxx(x.VRDeck, x.RoomService) AS sxx, regr_syy(x.VRDeck, x.RoomService) AS syy FROM x
  UNION ALL SELECT 'VRDeck' AS a, 'FoodCourt' AS b, regr_count(x.VRDeck, x.FoodCourt)::BIGINT AS n, regr_sxy(x.VRDeck, x.FoodCourt) AS sxy, regr_sxx(x.VRDeck, x.FoodCourt) AS sxx, regr_syy(x.VRDeck, x.FoodCourt) AS syy FROM x
  UNION ALL SELECT 'VRDeck' AS a, 'ShoppingMall' AS b, regr_count(x.VRDeck, x.ShoppingMall)::BIGINT AS n, regr_sxy(x.VRDeck, x.ShoppingMall) AS sxy, regr_sxx(x.VRDeck, x.ShoppingMall) AS sxx, regr_syy(x.VRDeck, x.ShoppingMall) AS syy FROM x
  UNION ALL SELECT 'VRDeck' AS a, 'Spa' AS b, regr_count(x.VRDeck, x.Spa)::BIGINT AS n, regr_sxy(x.VRDeck, x.Spa) AS sxy, regr_sxx(x.VRDeck, x.Spa) AS sxx, regr_syy(x.VRDeck, x.Spa) AS syy FROM x
  UNION ALL SELECT 'Transported' AS a, 'CryoSleep' AS b, regr_count(x.Transported, x.CryoSleep)::BIGINT AS n, regr_sxy(x.Transported, x.CryoSleep) AS sxy, regr_sxx(x.Transported, x.CryoSleep) AS sxx, regr_syy(x.Transported, x.CryoSleep) AS syy FROM x
  UNION ALL SELECT 'Transported' AS a, 'Age' AS b, regr_count(x.Transported, x.Age)::BIGINT AS n, regr_sxy(x.Transported, x.Age) AS sxy, regr_sxx(x.Transported, x.Age) AS sxx, regr_syy(x.Transported, x.Age) AS syy FROM x
  UNION ALL SELECT 'Transported' AS a, 'VIP' AS b, regr_count(x.Transported, x.VIP)::BIGINT AS n, regr_sxy(x.Transported, x.VIP) AS sxy, regr_sxx(x.Transported, x.VIP) AS sxx, regr_syy(x.Transported, x.VIP) AS syy FROM x
  UNION ALL SELECT 'Transported' AS a, 'RoomService' AS b, regr_count(x.Transported, x.RoomService)::BIGINT AS n, regr_sxy(x.Transported, x.RoomService) AS sxy, regr_sxx(x.Transported, x.RoomService) AS sxx, regr_syy(x.Transported, x.RoomService) AS syy FROM x
  UNION ALL SELECT 'Transported' AS a, 'FoodCourt' AS b, regr_count(x.Transported, x.FoodCourt)::BIGINT AS n, regr_sxy(x.Transported, x.FoodCourt) AS sxy, regr_sxx(x.Transported, x.FoodCourt) AS sxx, regr_syy(x.Transported, x.FoodCourt) AS syy FROM x
  UNION ALL SELECT 'Transported' AS a, 'ShoppingMall' AS b, regr_count(x.Transported, x.ShoppingMall)::BIGINT AS n, regr_sxy(x.Transported, x.ShoppingMall) AS sxy, regr_sxx(x.Transported, x.ShoppingMall) AS sxx, regr_syy(x.Transported, x.ShoppingMall) AS syy FROM x
  UNION ALL SELECT 'Transported' AS a, 'Spa' AS b, regr_count(x.Transported, x.Spa)::BIGINT AS n, regr_sxy(x.Transported, x.Spa) AS sxy, regr_sxx(x.Transported, x.Spa) AS sxx, regr_syy(x.Transported, x.Spa) AS syy FROM x
  UNION ALL SELECT 'Transported' AS a, 'VRDeck' AS b, regr_count(x.Transported, x.VRDeck)::BIGINT AS n, regr_sxy(x.Transported, x.VRDeck) AS sxy, regr_sxx(x.Transported, x.VRDeck) AS sxx, regr_syy(x.Transported, x.VRDeck) AS syy FROM x
)
SELECT a, b, n, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r FROM s
