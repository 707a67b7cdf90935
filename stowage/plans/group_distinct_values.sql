-- Distinct values per multi-member group (a null counts as one more value), as a distribution.
WITH p AS (
  SELECT * FROM passengers_train
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
),
long AS (
  SELECT split_part(PassengerId, '_', 1) AS g, 'HomePlanet' AS attribute, HomePlanet AS value FROM p
  UNION ALL SELECT split_part(PassengerId, '_', 1), 'Destination', Destination FROM p
  UNION ALL SELECT split_part(PassengerId, '_', 1), 'Cabin', Cabin FROM p
  UNION ALL SELECT split_part(PassengerId, '_', 1), 'deck',
                   CASE WHEN Cabin IS NOT NULL THEN split_part(Cabin, '/', 1) END FROM p
  UNION ALL SELECT split_part(PassengerId, '_', 1), 'family',
                   CASE WHEN Name IS NOT NULL THEN string_split(trim(Name), ' ')[-1] END FROM p
),
per_group AS (
  SELECT g, attribute, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS d
  FROM long GROUP BY g, attribute HAVING count(*) >= 2
),
dist AS (SELECT attribute, d, count(*) AS groups FROM per_group GROUP BY attribute, d)
SELECT attribute, d::BIGINT AS "distinct", groups,
       groups / sum(groups) OVER (PARTITION BY attribute) AS share
FROM dist
