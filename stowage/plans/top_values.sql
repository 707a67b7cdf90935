-- Most frequent value of each categorical column (ties to the smallest), count and share.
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
  SELECT 'HomePlanet' AS "column", HomePlanet AS v FROM p
  UNION ALL SELECT 'Destination', Destination FROM p
  UNION ALL SELECT 'Cabin', Cabin FROM p
  UNION ALL SELECT 'deck', CASE WHEN Cabin IS NOT NULL THEN split_part(Cabin, '/', 1) END FROM p
  UNION ALL SELECT 'Name', Name FROM p
),
c AS (SELECT "column", v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY ALL)
SELECT "column", v AS value, n, n / sum(n) OVER (PARTITION BY "column") AS share
FROM c QUALIFY row_number() OVER (PARTITION BY "column" ORDER BY n DESC, v) = 1
