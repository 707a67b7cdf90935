-- Value shares of categorical columns in the labelled and unlabelled manifests, and their difference.
WITH tr AS (
  SELECT * FROM passengers_train QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
),
te AS (
  SELECT * FROM passengers_test QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
),
long AS (
  SELECT 'train' AS side, 'HomePlanet' AS "column", HomePlanet AS value FROM tr
  UNION ALL SELECT 'train', 'CryoSleep', CryoSleep::VARCHAR FROM tr
  UNION ALL SELECT 'train', 'Destination', Destination FROM tr
  UNION ALL SELECT 'train', 'VIP', VIP::VARCHAR FROM tr
  UNION ALL SELECT 'train', 'deck', string_split(Cabin, '/')[1] FROM tr
  UNION ALL SELECT 'test', 'HomePlanet', HomePlanet FROM te
  UNION ALL SELECT 'test', 'CryoSleep', CryoSleep::VARCHAR FROM te
  UNION ALL SELECT 'test', 'Destination', Destination FROM te
  UNION ALL SELECT 'test', 'VIP', VIP::VARCHAR FROM te
  UNION ALL SELECT 'test', 'deck', string_split(Cabin, '/')[1] FROM te
),
c AS (
  SELECT "column", value,
         count(*) FILTER (WHERE side = 'train') / (SELECT count(*) FROM tr) AS train_share,
         count(*) FILTER (WHERE side = 'test') / (SELECT count(*) FROM te) AS test_share
  FROM long GROUP BY ALL
)
SELECT "column", value, train_share, test_share, test_share - train_share AS diff FROM c
