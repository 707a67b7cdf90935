-- Sorted codes of planet, destination, deck and side fitted on the labelled manifest, applied to the unlabelled one.
WITH tr AS (
  SELECT HomePlanet, Destination, string_split(Cabin, '/')[1] AS Deck, string_split(Cabin, '/')[3] AS Side
  FROM passengers_train
),
te AS (
  SELECT PassengerId, HomePlanet, Destination, string_split(Cabin, '/')[1] AS Deck, string_split(Cabin, '/')[3] AS Side
  FROM passengers_test QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
),
v AS (
  SELECT c, v, (row_number() OVER (PARTITION BY c ORDER BY v) - 1)::INT AS code FROM (
    SELECT DISTINCT 'HomePlanet' AS c, HomePlanet AS v FROM tr WHERE HomePlanet IS NOT NULL
    UNION SELECT DISTINCT 'Destination', Destination FROM tr WHERE Destination IS NOT NULL
    UNION SELECT DISTINCT 'Deck', Deck FROM tr WHERE Deck IS NOT NULL
    UNION SELECT DISTINCT 'Side', Side FROM tr WHERE Side IS NOT NULL)
)
SELECT PassengerId,
  CASE WHEN te.HomePlanet IS NULL THEN NULL ELSE coalesce((SELECT code FROM v WHERE c = 'HomePlanet' AND v = te.HomePlanet), -1) END::INT AS HomePlanet,
  CASE WHEN te.Destination IS NULL THEN NULL ELSE coalesce((SELECT code FROM v WHERE c = 'Destination' AND v = te.Destination), -1) END::INT AS Destination,
  CASE WHEN te.Deck IS NULL THEN NULL ELSE coalesce((SELECT code FROM v WHERE c = 'Deck' AND v = te.Deck), -1) END::INT AS Deck,
  CASE WHEN te.Side IS NULL THEN NULL ELSE coalesce((SELECT code FROM v WHERE c = 'Side' AND v = te.Side), -1) END::INT AS Side
FROM te
