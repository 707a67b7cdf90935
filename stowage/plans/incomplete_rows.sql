-- Passengers with at least one null or NaN field, and how many.
WITH p AS (
  SELECT * FROM passengers_train
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
),
m AS (
  SELECT PassengerId,
    ((PassengerId IS NULL)::INT + (HomePlanet IS NULL)::INT + (CryoSleep IS NULL)::INT
     + (Cabin IS NULL)::INT + (Destination IS NULL)::INT + (Age IS NULL OR isnan(Age))::INT
     + (VIP IS NULL)::INT + (RoomService IS NULL OR isnan(RoomService))::INT
     + (FoodCourt IS NULL OR isnan(FoodCourt))::INT
     + (ShoppingMall IS NULL OR isnan(ShoppingMall))::INT + (Spa IS NULL OR isnan(Spa))::INT
     + (VRDeck IS NULL OR isnan(VRDeck))::INT + (Name IS NULL)::INT
     + (Transported IS NULL)::INT)::INT AS missing
  FROM p
)
SELECT PassengerId, missing FROM m WHERE missing > 0
