-- Group size, group mean age and group median total spend on every member's row.
WITH p AS (
  SELECT * FROM passengers_train
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
),
s AS (
  SELECT PassengerId, split_part(PassengerId, '_', 1) AS g,
         CASE WHEN isnan(Age) THEN NULL ELSE Age END AS Age,
         CASE WHEN isnan(RoomService) THEN 0 ELSE coalesce(RoomService, 0) END
          + CASE WHEN isnan(FoodCourt) THEN 0 ELSE coalesce(FoodCourt, 0) END
          + CASE WHEN isnan(ShoppingMall) THEN 0 ELSE coalesce(ShoppingMall, 0) END
          + CASE WHEN isnan(Spa) THEN 0 ELSE coalesce(Spa, 0) END
          + CASE WHEN isnan(VRDeck) THEN 0 ELSE coalesce(VRDeck, 0) END AS total
  FROM p
),
g AS (
  SELECT g, count(*) AS group_size, avg(Age) AS group_mean_age,
         quantile_cont(total, 0.5) AS group_median_spend
  FROM s GROUP BY g
)
SELECT PassengerId, group_size, group_mean_age, group_median_spend FROM s JOIN g USING (g)
