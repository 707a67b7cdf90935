-- For each condition on one or two attributes: the value it suggests for another, its hits, and the gaps it would fill.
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
), cells AS (
  SELECT PassengerId, 'AgeBand' AS name, CASE WHEN Age > 0 AND Age <= 12 THEN '0-12' WHEN Age > 12 AND Age <= 24 THEN '12-24'
         WHEN Age > 24 AND Age <= 60 THEN '24-60' WHEN Age > 60 THEN '60+' END AS v FROM p
  UNION ALL SELECT PassengerId, 'CryoSleep', CryoSleep::VARCHAR FROM p
  UNION ALL SELECT PassengerId, 'Deck', split_part(Cabin, '/', 1) FROM p
  UNION ALL SELECT PassengerId, 'Destination', Destination FROM p
  UNION ALL SELECT PassengerId, 'HomePlanet', HomePlanet FROM p
  UNION ALL SELECT PassengerId, 'Side', split_part(Cabin, '/', 3) FROM p
  UNION ALL SELECT PassengerId, 'Spent', CASE WHEN greatest(RoomService, FoodCourt, ShoppingMall, Spa, VRDeck) > 0 THEN 'true'
         WHEN RoomService + FoodCourt + ShoppingMall + Spa + VRDeck IS NOT NULL THEN 'false' END FROM p
  UNION ALL SELECT PassengerId, 'VIP', VIP::VARCHAR FROM p
), conditions AS (
  SELECT PassengerId, name AS a, v AS a_value, NULL AS b, NULL AS b_value FROM cells WHERE v IS NOT NULL
  UNION ALL
  SELECT x.PassengerId, x.name, x.v, y.name, y.v FROM cells x JOIN cells y ON x.PassengerId = y.PassengerId AND x.name < y.name
  WHERE x.v IS NOT NULL AND y.v IS NOT NULL
), counts AS (
  SELECT a, a_value, b, b_value, t.name AS target, t.v AS fill, count(*) AS n
  FROM conditions c JOIN cells t ON c.PassengerId = t.PassengerId AND t.name != a AND t.name IS DISTINCT FROM b
  GROUP BY ALL
), ranked AS (
  SELECT *, coalesce(sum(n) FILTER (WHERE fill IS NOT NULL) OVER w, 0) AS known,
         coalesce(sum(n) FILTER (WHERE fill IS NULL) OVER w, 0) AS fillable,
         row_number() OVER (PARTITION BY a, a_value, b, b_value, target ORDER BY fill IS NULL, n DESC, fill) AS place
  FROM counts WINDOW w AS (PARTITION BY a, a_value, b, b_value, target)
), bases AS (
  SELECT name AS target, v AS fill, count(*) / sum(count(*)) OVER (PARTITION BY name) AS base
  FROM cells WHERE v IS NOT NULL GROUP BY name, v
)
SELECT a, a_value, b, b_value, target, fill, known::BIGINT AS known, n AS hits, n / known AS confidence, base,
       fillable::BIGINT AS fillable
FROM ranked JOIN bases USING (target, fill) WHERE place = 1 AND known > 0
