-- Sleepers, sleepers with spend, their summed spend, awake count and awake non-spender share.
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
)
SELECT count(*) FILTER (WHERE CryoSleep) AS sleepers,
       count(*) FILTER (WHERE CryoSleep AND (coalesce(RoomService, 0) > 0 OR coalesce(FoodCourt, 0) > 0
         OR coalesce(ShoppingMall, 0) > 0 OR coalesce(Spa, 0) > 0 OR coalesce(VRDeck, 0) > 0)) AS spending_sleepers,
       coalesce(sum(coalesce(RoomService, 0) + coalesce(FoodCourt, 0) + coalesce(ShoppingMall, 0)
         + coalesce(Spa, 0) + coalesce(VRDeck, 0)) FILTER (WHERE CryoSleep), 0) AS sleeper_spend,
       count(*) FILTER (WHERE NOT CryoSleep) AS awake,
       CASE WHEN count(*) FILTER (WHERE NOT CryoSleep) > 0 THEN
         (count(*) FILTER (WHERE NOT CryoSleep AND coalesce(RoomService, 0) = 0 AND coalesce(FoodCourt, 0) = 0
           AND coalesce(ShoppingMall, 0) = 0 AND coalesce(Spa, 0) = 0 AND coalesce(VRDeck, 0) = 0))
         / count(*) FILTER (WHERE NOT CryoSleep) END AS awake_rate_no_spend
FROM p
