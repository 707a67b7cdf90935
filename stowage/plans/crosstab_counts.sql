-- Counts of observed value pairs for several attribute pairs; nulls left out.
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
  SELECT HomePlanet, CryoSleep::VARCHAR AS CryoSleep, Destination, VIP::VARCHAR AS VIP,
         Transported::VARCHAR AS Transported,
         CASE WHEN Cabin IS NOT NULL THEN string_split(Cabin, '/')[1] END AS deck,
         CASE WHEN Cabin IS NOT NULL THEN string_split(Cabin, '/')[3] END AS side
  FROM p
),
long AS (
  SELECT 'HomePlanet|deck' AS pair, HomePlanet AS a, deck AS b FROM r
  UNION ALL SELECT 'CryoSleep|Transported', CryoSleep, Transported FROM r
  UNION ALL SELECT 'deck|Transported', deck, Transported FROM r
  UNION ALL SELECT 'HomePlanet|Transported', HomePlanet, Transported FROM r
  UNION ALL SELECT 'Destination|Transported', Destination, Transported FROM r
  UNION ALL SELECT 'VIP|Transported', VIP, Transported FROM r
  UNION ALL SELECT 'side|Transported', side, Transported FROM r
)
SELECT pair, a, b, count(*) AS n FROM long WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL
