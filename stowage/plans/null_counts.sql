-- Missing (null or NaN) cells per column, ranked from the fewest.
WITH p AS (
  SELECT * FROM passengers_train
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
),
c AS (
  SELECT 'PassengerId' AS "column", count(*) FILTER (WHERE (PassengerId IS NULL)) AS missing, count(*) FILTER (WHERE (PassengerId IS NULL)) / count(*) AS share FROM p
  UNION ALL SELECT 'HomePlanet' AS "column", count(*) FILTER (WHERE (HomePlanet IS NULL)) AS missing, count(*) FILTER (WHERE (HomePlanet IS NULL)) / count(*) AS share FROM p
  UNION ALL SELECT 'CryoSleep' AS "column", count(*) FILTER (WHERE (CryoSleep IS NULL)) AS missing, count(*) FILTER (WHERE (CryoSleep IS NULL)) / count(*) AS share FROM p
  UNION ALL SELECT 'Cabin' AS "column", count(*) FILTER (WHERE (Cabin IS NULL)) AS missing, count(*) FILTER (WHERE (Cabin IS NULL)) / count(*) AS share FROM p
  UNION ALL SELECT 'Destination' AS "column", count(*) FILTER (WHERE (Destination IS NULL)) AS missing, count(*) FILTER (WHERE (Destination IS NULL)) / count(*) AS share FROM p
  UNION ALL SELECT 'Age' AS "column", count(*) FILTER (WHERE (Age IS NULL OR isnan(Age))) AS missing, count(*) FILTER (WHERE (Age IS NULL OR isnan(Age))) / count(*) AS share FROM p
  UNION ALL SELECT 'VIP' AS "column", count(*) FILTER (WHERE (VIP IS NULL)) AS missing, count(*) FILTER (WHERE (VIP IS NULL)) / count(*) AS share FROM p
  UNION ALL SELECT 'RoomService' AS "column", count(*) FILTER (WHERE (RoomService IS NULL OR isnan(RoomService))) AS missing, count(*) FILTER (WHERE (RoomService IS NULL OR isnan(RoomService))) / count(*) AS share FROM p
  UNION ALL SELECT 'FoodCourt' AS "column", count(*) FILTER (WHERE (FoodCourt IS NULL OR isnan(FoodCourt))) AS missing, count(*) FILTER (WHERE (FoodCourt IS NULL OR isnan(FoodCourt))) / count(*) AS share FROM p
  UNION ALL SELECT 'ShoppingMall' AS "column", count(*) FILTER (WHERE (ShoppingMall IS NULL OR isnan(ShoppingMall))) AS missing, count(*) FILTER (WHERE (ShoppingMall IS NULL OR isnan(ShoppingMall))) / count(*) AS share FROM p
  UNION ALL SELECT 'Spa' AS "column", count(*) FILTER (WHERE (Spa IS NULL OR isnan(Spa))) AS missing, count(*) FILTER (WHERE (Spa IS NULL OR isnan(Spa))) / count(*) AS share FROM p
  UNION ALL SELECT 'VRDeck' AS "column", count(*) FILTER (WHERE (VRDeck IS NULL OR isnan(VRDeck))) AS missing, count(*) FILTER (WHERE (VRDeck IS NULL OR isnan(VRDeck))) / count(*) AS share FROM p
  UNION ALL SELECT 'Name' AS "column", count(*) FILTER (WHERE (Name IS NULL)) AS missing, count(*) FILTER (WHERE (Name IS NULL)) / count(*) AS share FROM p
  UNION ALL SELECT 'Transported' AS "column", count(*) FILTER (WHERE (Transported IS NULL)) AS missing, count(*) FILTER (WHERE (Transported IS NULL)) / count(*) AS share FROM p
)
SELECT "column", missing, share, row_number() OVER (ORDER BY missing, "column")::INT AS rank FROM c
