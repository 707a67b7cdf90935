-- Each category's passengers as a percent of known values and of all passengers.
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
long AS (
  SELECT 'HomePlanet' AS attribute, HomePlanet AS value FROM p
  UNION ALL SELECT 'Destination', Destination FROM p
  UNION ALL SELECT 'CryoSleep', CryoSleep::VARCHAR FROM p
  UNION ALL SELECT 'VIP', VIP::VARCHAR FROM p
  UNION ALL SELECT 'deck', CASE WHEN Cabin IS NOT NULL THEN split_part(Cabin, '/', 1) END FROM p
),
c AS (SELECT attribute, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT attribute, value, n,
       round_even(100.0 * n / sum(n) OVER (PARTITION BY attribute), 2) AS pct_known,
       round_even(100.0 * n / (SELECT count(*) FROM p), 2) AS pct_all
FROM c
