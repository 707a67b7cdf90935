-- Members of multi-member groups with exactly one spender, and their share of all passengers.
WITH p AS (
  SELECT * FROM passengers_train
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
),
s AS (
  SELECT PassengerId, split_part(PassengerId, '_', 1) AS g,
         (CASE WHEN isnan(RoomService) THEN 0 ELSE coalesce(RoomService, 0) END
          + CASE WHEN isnan(FoodCourt) THEN 0 ELSE coalesce(FoodCourt, 0) END
          + CASE WHEN isnan(ShoppingMall) THEN 0 ELSE coalesce(ShoppingMall, 0) END
          + CASE WHEN isnan(Spa) THEN 0 ELSE coalesce(Spa, 0) END
          + CASE WHEN isnan(VRDeck) THEN 0 ELSE coalesce(VRDeck, 0) END) > 0 AS spender
  FROM p
),
g AS (
  SELECT g FROM s GROUP BY g HAVING count(*) >= 2 AND count(*) FILTER (WHERE spender) = 1
),
kept AS (SELECT * FROM s WHERE g IN (SELECT g FROM g))
SELECT PassengerId, g AS "group", spender,
       (SELECT count(*) FROM kept) / (SELECT count(*) FROM p) AS share_of_all
FROM kept
