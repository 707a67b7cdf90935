-- Age quartiles, whiskers within 1.5 IQR and outlier counts per home planet and outcome.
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
a AS (SELECT HomePlanet, Transported, Age AS x FROM p WHERE Age IS NOT NULL AND HomePlanet IS NOT NULL),
q AS (
  SELECT HomePlanet, Transported, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM a GROUP BY ALL
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.HomePlanet, f.Transported, f.n, f.q1, f.median, f.q3,
       min(a.x) FILTER (WHERE a.x >= f.lf) AS low_whisker, max(a.x) FILTER (WHERE a.x <= f.hf) AS high_whisker,
       count(*) FILTER (WHERE a.x < f.lf OR a.x > f.hf) AS outliers
FROM f JOIN a USING (HomePlanet, Transported)
GROUP BY f.HomePlanet, f.Transported, f.n, f.q1, f.median, f.q3
