-- Passengers kept after removing lone travellers under 12 and deck T; unknowns stay.
WITH p AS (
  SELECT * FROM passengers_train
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
),
k AS (
  SELECT *, max(TRY_CAST(replace(string_split(PassengerId, '_')[-1], '0', '') AS BIGINT))
              OVER (PARTITION BY split_part(PassengerId, '_', 1)) AS size
  FROM p
)
SELECT PassengerId, HomePlanet, CryoSleep, Cabin, Destination, Age, VIP, RoomService, FoodCourt,
       ShoppingMall, Spa, VRDeck, Name, Transported
FROM k
WHERE NOT coalesce(size = 1 AND Age < 12, false)
  AND NOT coalesce(split_part(Cabin, '/', 1) = 'T', false)
