-- Missing planet from the deck (G: Earth; A, B, C: Europa); missing VIP on deck G: false.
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
d AS (SELECT *, split_part(Cabin, '/', 1) AS deck FROM p)
SELECT PassengerId,
       coalesce(HomePlanet, CASE WHEN deck = 'G' THEN 'Earth' WHEN deck IN ('A', 'B', 'C') THEN 'Europa' END)
         AS HomePlanet,
       coalesce(VIP, CASE WHEN deck = 'G' THEN false END) AS VIP
FROM d
