-- Gaussian density of age per class, scaled by class share, 200 points reaching 3 bandwidths.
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
a AS (SELECT Transported AS class, Age AS x FROM p WHERE Age IS NOT NULL),
s AS (
  SELECT class, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi
  FROM a GROUP BY class
),
g AS (
  SELECT class, h, n, point::INT AS point, (lo - 3 * h) + (point - 1) * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS gx
  FROM s, range(1, 201) t(point) WHERE h > 0
)
SELECT g.class, g.point, g.gx AS x,
       sum(exp(-0.5 * ((g.gx - a.x) / g.h) * ((g.gx - a.x) / g.h)))
         / ((SELECT count(*) FROM a) * g.h * sqrt(2 * pi())) AS density
FROM g JOIN a USING (class) GROUP BY g.class, g.point, g.gx, g.h
