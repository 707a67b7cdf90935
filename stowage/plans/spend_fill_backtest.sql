-- Each known bill of awake passengers, estimated from all other known bills of the deck and of the travel group.
WITH p AS (
  SELECT * FROM passengers_train
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
),
cells AS (
  SELECT PassengerId AS id, split_part(PassengerId, '_', 1) AS grp, split_part(Cabin, '/', 1) AS deck, CryoSleep AS asleep,
         unnest(['RoomService', 'FoodCourt', 'ShoppingMall', 'Spa', 'VRDeck']) AS "column",
         unnest([RoomService, FoodCourt, ShoppingMall, Spa, VRDeck]) AS x
  FROM p
),
known AS (SELECT * FROM cells WHERE x IS NOT NULL AND NOT isnan(x)),
lists AS (
  SELECT "column", grp, NULL AS deck, list_sort(list(x)) AS xs, sum(x) AS total FROM known GROUP BY "column", grp
  UNION ALL
  SELECT "column", NULL, deck, list_sort(list(x)), sum(x) FROM known WHERE deck IS NOT NULL GROUP BY "column", deck
),
hidden AS (
  SELECT k.id, k."column", k.x, l.grp IS NOT NULL AS by_group, len(l.xs) - 1 AS others, (l.total - k.x) / (len(l.xs) - 1) AS mean,
         l.xs, list_position(l.xs, k.x) AS place
  FROM known k JOIN lists l ON k."column" = l."column" AND (k.grp = l.grp OR k.deck = l.deck)
  WHERE NOT k.asleep AND k.deck IS NOT NULL AND len(l.xs) > 1
),
estimates AS (
  SELECT *, (xs[(others + 1) // 2 + CASE WHEN (others + 1) // 2 >= place THEN 1 ELSE 0 END]
             + xs[others // 2 + 1 + CASE WHEN others // 2 + 1 >= place THEN 1 ELSE 0 END]) / 2 AS median,
         count(*) OVER (PARTITION BY id, "column") AS sides
  FROM hidden
),
errors AS (
  SELECT "column", unnest(CASE WHEN by_group THEN ['group_mean', 'group_median'] ELSE ['mean', 'median'] END) AS strategy,
         unnest([mean - x, median - x]) AS off
  FROM estimates WHERE sides = 2
)
SELECT "column", strategy, count(*) AS n, avg(abs(off)) AS mae, sqrt(avg(off * off)) AS rmse
FROM errors GROUP BY "column", strategy
