-- Missing destination, planet and cabin parts from the group's most common value, or a default.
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
  SELECT PassengerId, split_part(PassengerId, '_', 1) AS g, Destination, HomePlanet,
         string_split(Cabin, '/')[1] AS Deck, string_split(Cabin, '/')[2] AS CabinNum,
         string_split(Cabin, '/')[3] AS Side
  FROM p
),
long AS (
  SELECT g, PassengerId, 'Destination' AS c, Destination AS v FROM r
  UNION ALL SELECT g, PassengerId, 'HomePlanet', HomePlanet FROM r
  UNION ALL SELECT g, PassengerId, 'Deck', Deck FROM r
  UNION ALL SELECT g, PassengerId, 'CabinNum', CabinNum FROM r
  UNION ALL SELECT g, PassengerId, 'Side', Side FROM r
),
counts AS (SELECT g, c, v, count(*) AS n, min(PassengerId) AS first_id FROM long WHERE v IS NOT NULL GROUP BY ALL),
modes AS (SELECT g, c, v FROM counts QUALIFY row_number() OVER (PARTITION BY g, c ORDER BY n DESC, first_id) = 1),
sizes AS (SELECT g, count(*) AS size FROM r GROUP BY g),
w AS (
  SELECT g, max(v) FILTER (WHERE c = 'Destination') AS m_dest, max(v) FILTER (WHERE c = 'HomePlanet') AS m_home,
         max(v) FILTER (WHERE c = 'Deck') AS m_deck, max(v) FILTER (WHERE c = 'CabinNum') AS m_num,
         max(v) FILTER (WHERE c = 'Side') AS m_side
  FROM modes GROUP BY g
)
SELECT PassengerId,
       coalesce(Destination, CASE WHEN size > 1 THEN m_dest END, 'TRAPPIST-1e') AS Destination,
       coalesce(HomePlanet, CASE WHEN size > 1 THEN m_home END, 'Earth') AS HomePlanet,
       coalesce(Deck, CASE WHEN size > 1 THEN m_deck END, 'F') AS Deck,
       coalesce(CabinNum, CASE WHEN size > 1 THEN m_num END, 'Missing') AS CabinNum,
       coalesce(Side, CASE WHEN size > 1 THEN m_side END, 'Missing') AS Side
FROM r JOIN sizes USING (g) LEFT JOIN w USING (g)
