-- Share transported per deck after filling unknown decks from the group's most common deck.
WITH p AS (
  SELECT * FROM passengers_train
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
),
r AS (
  SELECT PassengerId, split_part(PassengerId, '_', 1) AS g,
         CASE WHEN Cabin IS NOT NULL THEN split_part(Cabin, '/', 1) END AS deck, Transported
  FROM p
),
sizes AS (SELECT g, count(*) AS size FROM r GROUP BY g),
counts AS (
  SELECT g, deck, count(*) AS n, min(PassengerId) AS first_id
  FROM r WHERE deck IS NOT NULL GROUP BY g, deck
),
modes AS (
  SELECT g, deck AS mode FROM counts
  QUALIFY row_number() OVER (PARTITION BY g ORDER BY n DESC, first_id) = 1
),
filled AS (
  SELECT coalesce(r.deck, CASE WHEN sizes.size > 1 THEN modes.mode END, 'F') AS deck, r.Transported
  FROM r JOIN sizes USING (g) LEFT JOIN modes USING (g)
)
SELECT deck, count(*) AS passengers, count(*) FILTER (WHERE Transported) AS transported,
       (count(*) FILTER (WHERE Transported)) / count(*) AS share
FROM filled GROUP BY deck
