-- Correlation of missing indicators over incomplete passengers; constant indicators left out.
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
x AS (SELECT (HomePlanet IS NULL)::DOUBLE AS HomePlanet, (CryoSleep IS NULL)::DOUBLE AS CryoSleep, (Cabin IS NULL)::DOUBLE AS Cabin, (Destination IS NULL)::DOUBLE AS Destination, (Age IS NULL)::DOUBLE AS Age, (VIP IS NULL)::DOUBLE AS VIP, (Name IS NULL)::DOUBLE AS Name, (RoomService + FoodCourt + ShoppingMall + Spa + VRDeck IS NULL)::DOUBLE AS spend FROM p),
k AS (SELECT * FROM x WHERE greatest(HomePlanet, CryoSleep, Cabin, Destination, Age, VIP, spend, Name) > 0),
s AS (
  SELECT 'CryoSleep' AS a, 'HomePlanet' AS b, regr_sxy(k.CryoSleep, k.HomePlanet) AS sxy, regr_sxx(k.CryoSleep, k.HomePlanet) AS sxx, regr_syy(k.CryoSleep, k.HomePlanet) AS syy FROM k
  UNION ALL SELECT 'Cabin' AS a, 'HomePlanet' AS b, regr_sxy(k.Cabin, k.HomePlanet) AS sxy, regr_sxx(k.Cabin, k.HomePlanet) AS sxx, regr_syy(k.Cabin, k.HomePlanet) AS syy FROM k
  UNION ALL SELECT 'Cabin' AS a, 'CryoSleep' AS b, regr_sxy(k.Cabin, k.CryoSleep) AS sxy, regr_sxx(k.Cabin, k.CryoSleep) AS sxx, regr_syy(k.Cabin, k.CryoSleep) AS syy FROM k
  UNION ALL SELECT 'Destination' AS a, 'HomePlanet' AS b, regr_sxy(k.Destination, k.HomePlanet) AS sxy, regr_sxx(k.Destination, k.HomePlanet) AS sxx, regr_syy(k.Destination, k.HomePlanet) AS syy FROM k
  UNION ALL SELECT 'Destination' AS a, 'CryoSleep' AS b, regr_sxy(k.Destination, k.CryoSleep) AS sxy, regr_sxx(k.Destination, k.CryoSleep) AS sxx, regr_syy(k.Destination, k.CryoSleep) AS syy FROM k
  UNION ALL SELECT 'Destination' AS a, 'Cabin' AS b, regr_sxy(k.Destination, k.Cabin) AS sxy, regr_sxx(k.Destination, k.Cabin) AS sxx, regr_syy(k.Destination, k.Cabin) AS syy FROM k
  UNION ALL SELECT 'Age' AS a, 'HomePlanet' AS b, regr_sxy(k.Age, k.HomePlanet) AS sxy, regr_sxx(k.Age, k.HomePlanet) AS sxx, regr_syy(k.Age, k.HomePlanet) AS syy FROM k
  UNION ALL SELECT 'Age' AS a, 'CryoSleep' AS b, regr_sxy(k.Age, k.CryoSleep) AS sxy, regr_sxx(k.Age, k.CryoSleep) AS sxx, regr_syy(k.Age, k.CryoSleep) AS syy FROM k
  UNION ALL SELECT 'Age' AS a, 'Cabin' AS b, regr_sxy(k.Age, k.Cabin) AS sxy, regr_sxx(k.Age, k.Cabin) AS sxx, regr_syy(k.Age, k.Cabin) AS syy FROM k
  UNION ALL SELECT 'Age' AS a, 'Destination' AS b, regr_sxy(k.Age, k.Destination) AS sxy, regr_sxx(k.Age, k.Destination) AS sxx, regr_syy(k.Age, k.Destination) AS syy FROM k
  UNION ALL SELECT 'VIP' AS a, 'HomePlanet' AS b, regr_sxy(k.VIP, k.HomePlanet) AS sxy, regr_sxx(k.VIP, k.HomePlanet) AS sxx, regr_syy(k.VIP, k.HomePlanet) AS syy FROM k
  UNION ALL SELECT 'VIP' AS a, 'CryoSleep' AS b, regr_sxy(k.VIP, k.CryoSleep) AS sxy, regr_sxx(k.VIP, k.CryoSleep) AS sxx, regr_syy(k.VIP, k.CryoSleep) AS syy FROM k
  UNION ALL SELECT 'VIP' AS a, 'Cabin' AS b, regr_sxy(k.VIP, k.Cabin) AS sxy, regr_sxx(k.VIP, k.Cabin) AS sxx, regr_syy(k.VIP, k.Cabin) AS syy FROM k
  UNION ALL SELECT 'VIP' AS a, 'Destination' AS b, regr_sxy(k.VIP, k.Destination) AS sxy, regr_sxx(k.VIP, k.Destination) AS sxx, regr_syy(k.VIP, k.Destination) AS syy FROM k
  UNION ALL SELECT 'VIP' AS a, 'Age' AS b, regr_sxy(k.VIP, k.Age) AS sxy, regr_sxx(k.VIP, k.Age) AS sxx, regr_syy(k.VIP, k.Age) AS syy FROM k
  UNION ALL SELECT 'spend' AS a, 'HomePlanet' AS b, regr_sxy(k.spend, k.HomePlanet) AS sxy, regr_sxx(k.spend, k.HomePlanet) AS sxx, regr_syy(k.spend, k.HomePlanet) AS syy FROM k
  UNION ALL SELECT 'spend' AS a, 'CryoSleep' AS b, regr_sxy(k.spend, k.CryoSleep) AS sxy, regr_sxx(k.spend, k.CryoSleep) AS sxx, regr_syy(k.spend, k.CryoSleep) AS syy FROM k
  UNION ALL SELECT 'spend' AS a, 'Cabin' AS b, regr_sxy(k.spend, k.Cabin) AS sxy, regr_sxx(k.spend, k.Cabin) AS sxx, regr_syy(k.spend, k.Cabin) AS syy FROM k
  UNION ALL SELECT 'spend' AS a, 'Destination' AS b, regr_sxy(k.spend, k.Destination) AS sxy, regr_sxx(k.spend, k.Destination) AS sxx, regr_syy(k.spend, k.Destination) AS syy FROM k
  UNION ALL SELECT 'spend' AS a, 'Age' AS b, regr_sxy(k.spend, k.Age) AS sxy, regr_sxx(k.spend, k.Age) AS sxx, regr_syy(k.spend, k.Age) AS syy FROM k
  UNION ALL SELECT 'spend' AS a, 'VIP' AS b, regr_sxy(k.spend, k.VIP) AS sxy, regr_sxx(k.spend, k.VIP) AS sxx, regr_syy(k.spend, k.VIP) AS syy FROM k
  UNION ALL SELECT 'Name' AS a, 'HomePlanet' AS b, regr_sxy(k.Name, k.HomePlanet) AS sxy, regr_sxx(k.Name, k.HomePlanet) AS sxx, regr_syy(k.Name, k.HomePlanet) AS syy FROM k
  UNION ALL SELECT 'Name' AS a, 'CryoSleep' AS b, regr_sxy(k.Name, k.CryoSleep) AS sxy, regr_sxx(k.Name, k.CryoSleep) AS sxx, regr_syy(k.Name, k.CryoSleep) AS syy FROM k
  UNION ALL SELECT 'Name' AS a, 'Cabin' AS b, regr_sxy(k.Name, k.Cabin) AS sxy, regr_sxx(k.Name, k.Cabin) AS sxx, regr_syy(k.Name, k.Cabin) AS syy FROM k
  UNION ALL SELECT 'Name' AS a, 'Destination' AS b, regr_sxy(k.Name, k.Destination) AS sxy, regr_sxx(k.Name, k.Destination) AS sxx, regr_syy(k.Name, k.Destination) AS syy FROM k
  UNION ALL SELECT 'Name' AS a, 'Age' AS b, regr_sxy(k.Name, k.Age) AS sxy, regr_sxx(k.Name, k.Age) AS sxx, regr_syy(k.Name, k.Age) AS syy FROM k
  UNION ALL SELECT 'Name' AS a, 'VIP' AS b, regr_sxy(k.Name, k.VIP) AS sxy, regr_sxx(k.Name, k.VIP) AS sxx, regr_syy(k.Name, k.VIP) AS syy FROM k
  UNION ALL SELECT 'Name' AS a, 'spend' AS b, regr_sxy(k.Name, k.spend) AS sxy, regr_sxx(k.Name, k.spend) AS sxx, regr_syy(k.Name, k.spend) AS syy FROM k
)
SELECT a, b, sxy / sqrt(sxx * syy) AS r FROM s WHERE sxx > 0 AND syy > 0
