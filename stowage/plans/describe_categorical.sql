-- Non-null count, distinct values, most frequent value (ties to the smallest) and its count.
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
  SELECT 'PassengerId' AS "column", PassengerId AS v FROM p
  UNION ALL SELECT 'HomePlanet', HomePlanet FROM p
  UNION ALL SELECT 'CryoSleep', CryoSleep::VARCHAR FROM p
  UNION ALL SELECT 'Cabin', Cabin FROM p
  UNION ALL SELECT 'Destination', Destination FROM p
  UNION ALL SELECT 'VIP', VIP::VARCHAR FROM p
  UNION ALL SELECT 'Name', Name FROM p
  UNION ALL SELECT 'Transported', Transported::VARCHAR FROM p
),
c AS (SELECT "column", v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY ALL),
top AS (SELECT "column", v, n FROM c QUALIFY row_number() OVER (PARTITION BY "column" ORDER BY n DESC, v) = 1)
SELECT c."column", sum(c.n)::BIGINT AS n, count(*) AS "distinct", top.v AS top, top.n AS freq
FROM c JOIN top USING ("column") GROUP BY c."column", top.v, top.n
