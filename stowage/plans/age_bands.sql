-- Right-closed age bands; age 0 and missing age get none.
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
SELECT PassengerId,
       CASE WHEN Age > 0 AND Age <= 12 THEN 1 WHEN Age > 12 AND Age <= 24 THEN 2
            WHEN Age > 24 AND Age <= 60 THEN 3 WHEN Age > 60 THEN 4 END::INT AS band,
       CASE WHEN Age > 0 AND Age <= 12 THEN '0-12' WHEN Age > 12 AND Age <= 24 THEN '12-24'
            WHEN Age > 24 AND Age <= 60 THEN '24-60' WHEN Age > 60 THEN '60+' END AS label
FROM p
