-- Missing-field patterns per band of the key order (100 equal bands).
WITH p AS (
  SELECT * FROM passengers_train
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
),
r AS (SELECT CASE WHEN (PassengerId IS NULL) THEN '1' ELSE '0' END || CASE WHEN (HomePlanet IS NULL) THEN '1' ELSE '0' END || CASE WHEN (CryoSleep IS NULL) THEN '1' ELSE '0' END || CASE WHEN (Cabin IS NULL) THEN '1' ELSE '0' END || CASE WHEN (Destination IS NULL) THEN '1' ELSE '0' END || CASE WHEN (Age IS NULL OR isnan(Age)) THEN '1' ELSE '0' END || CASE WHEN (VIP IS NULL) THEN '1' ELSE '0' END || CASE WHEN (RoomService IS NULL OR isnan(RoomService)) THEN '1' ELSE '0' END || CASE WHEN (FoodCourt IS NULL OR isnan(FoodCourt)) THEN '1' ELSE '0' END || CASE WHEN (ShoppingMall IS NULL OR isnan(ShoppingMall)) THEN '1' ELSE '0' END || CASE WHEN (Spa IS NULL OR isnan(Spa)) THEN '1' ELSE '0' END || CASE WHEN (VRDeck IS NULL OR isnan(VRDeck)) THEN '1' ELSE '0' END || CASE WHEN (Name IS NULL) THEN '1' ELSE '0' END || CASE WHEN (Transported IS NULL) THEN '1' ELSE '0' END AS pattern, row_number() OVER (ORDER BY PassengerId) AS rk FROM p)
SELECT floor((rk - 1) * 100 / (SELECT count(*) FROM r))::INT AS band, pattern, count(*) AS n FROM r GROUP BY ALL
