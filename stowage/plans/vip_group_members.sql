-- Members of multi-member groups that contain at least one VIP.
WITH p AS (
  SELECT * FROM passengers_train
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
),
g AS (
  SELECT split_part(PassengerId, '_', 1) AS g
  FROM p GROUP BY 1 HAVING count(*) >= 2 AND count(*) FILTER (WHERE VIP) >= 1
)
SELECT PassengerId, split_part(PassengerId, '_', 1) AS "group", VIP
FROM p WHERE split_part(PassengerId, '_', 1) IN (SELECT g FROM g)
