-- Share transported for each value of each categorical attribute and age band.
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
  SELECT 'HomePlanet' AS attribute, HomePlanet AS value, Transported FROM p
  UNION ALL SELECT 'CryoSleep', CryoSleep::VARCHAR, Transported FROM p
  UNION ALL SELECT 'Destination', Destination, Transported FROM p
  UNION ALL SELECT 'VIP', VIP::VARCHAR, Transported FROM p
  UNION ALL SELECT 'deck', string_split(Cabin, '/')[1], Transported FROM p
  UNION ALL SELECT 'side', string_split(Cabin, '/')[3], Transported FROM p
  UNION ALL SELECT 'age_band', CASE WHEN Age > 0 AND Age <= 12 THEN '0-12' WHEN Age > 12 AND Age <= 24 THEN '12-24'
            WHEN Age > 24 AND Age <= 60 THEN '24-60' WHEN Age > 60 THEN '60+' END, Transported FROM p
)
SELECT attribute, value, count(*) AS n, avg(Transported::DOUBLE) AS rate
FROM long WHERE value IS NOT NULL GROUP BY ALL
