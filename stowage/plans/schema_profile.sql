-- Type, non-null count (NaN counts as a value) and row count per column, all rows as stored.
WITH t AS (SELECT * FROM passengers_train)
SELECT 'PassengerId' AS "column", 'string' AS type, count(PassengerId) AS non_null, count(*) AS "rows" FROM t
UNION ALL SELECT 'HomePlanet', 'string', count(HomePlanet), count(*) FROM t
UNION ALL SELECT 'CryoSleep', 'boolean', count(CryoSleep), count(*) FROM t
UNION ALL SELECT 'Cabin', 'string', count(Cabin), count(*) FROM t
UNION ALL SELECT 'Destination', 'string', count(Destination), count(*) FROM t
UNION ALL SELECT 'Age', 'double', count(Age), count(*) FROM t
UNION ALL SELECT 'VIP', 'boolean', count(VIP), count(*) FROM t
UNION ALL SELECT 'RoomService', 'double', count(RoomService), count(*) FROM t
UNION ALL SELECT 'FoodCourt', 'double', count(FoodCourt), count(*) FROM t
UNION ALL SELECT 'ShoppingMall', 'double', count(ShoppingMall), count(*) FROM t
UNION ALL SELECT 'Spa', 'double', count(Spa), count(*) FROM t
UNION ALL SELECT 'VRDeck', 'double', count(VRDeck), count(*) FROM t
UNION ALL SELECT 'Name', 'string', count(Name), count(*) FROM t
UNION ALL SELECT 'Transported', 'boolean', count(Transported), count(*) FROM t
