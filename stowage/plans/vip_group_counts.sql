-- Among multi-member groups with a VIP, the distribution of the number of VIPs.
WITH p AS (
  SELECT * FROM passengers_train
  QUALIFY row_number() OVER (PARTITION BY PassengerId ORDER BY PassengerId) = 1
),
g AS (
  SELECT split_part(PassengerId, '_', 1) AS g, count(*) FILTER (WHERE VIP) AS vips
  FROM p GROUP BY 1 HAVING count(*) >= 2 AND count(*) FILTER (WHERE VIP) >= 1
)
SELECT vips::BIGINT AS vips, count(*) AS groups, count(*) / (SELECT count(*) FROM g) AS share
FROM g GROUP BY vips
