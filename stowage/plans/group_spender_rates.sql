-- Shares of multi-member groups with any non-spender, at least half spenders, exactly one spender.
WITH p AS (
  SELECT * FROM passengers_train
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
),
s AS (
  SELECT split_part(PassengerId, '_', 1) AS g,
         (CASE WHEN isnan(RoomService) THEN 0 ELSE coalesce(RoomService, 0) END
          + CASE WHEN isnan(FoodCourt) THEN 0 ELSE coalesce(FoodCourt, 0) END
          + CASE WHEN isnan(ShoppingMall) THEN 0 ELSE coalesce(ShoppingMall, 0) END
          + CASE WHEN isnan(Spa) THEN 0 ELSE coalesce(Spa, 0) END
          + CASE WHEN isnan(VRDeck) THEN 0 ELSE coalesce(VRDeck, 0) END) > 0 AS spender
  FROM p
),
g AS (
  SELECT g, count(*) AS n, count(*) FILTER (WHERE spender) AS spenders
  FROM s GROUP BY g HAVING count(*) >= 2
),
c AS (
  SELECT count(*) AS groups,
         count(*) FILTER (WHERE spenders < n) AS any_non_spender,
         count(*) FILTER (WHERE spenders * 2 >= n) AS half_spenders,
         count(*) FILTER (WHERE spenders = 1) AS one_spender
  FROM g
)
SELECT groups, any_non_spender, half_spenders, one_spender,
       CASE WHEN groups > 0 THEN any_non_spender / groups END AS share_any_non_spender,
       CASE WHEN groups > 0 THEN half_spenders / groups END AS share_half_spenders,
       CASE WHEN groups > 0 THEN one_spender / groups END AS share_one_spender
FROM c
