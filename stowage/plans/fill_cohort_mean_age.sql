-- Missing ages: rounded group mean for multi-member groups, rounded lone-traveller mean for the rest.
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
r AS (
  SELECT PassengerId, Age, split_part(PassengerId, '_', 1) AS g,
         max(TRY_CAST(replace(string_split(PassengerId, '_')[-1], '0', '') AS BIGINT))
           OVER (PARTITION BY split_part(PassengerId, '_', 1)) AS size
  FROM p
),
gm AS (SELECT g, round_even(avg(Age), 0) AS m FROM r GROUP BY g),
lone AS (SELECT round_even(avg(Age), 0) AS m FROM r WHERE size = 1)
SELECT PassengerId,
       CASE WHEN Age IS NOT NULL THEN Age WHEN size > 1 THEN gm.m WHEN size = 1 THEN (SELECT m FROM lone) END AS Age
FROM r JOIN gm USING (g)
