-- Age threshold with the lowest weighted sleep entropy among passengers with all bills known and zero.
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
  SELECT Age, CryoSleep FROM p
  WHERE RoomService = 0 AND FoodCourt = 0 AND ShoppingMall = 0 AND Spa = 0 AND VRDeck = 0
    AND Age IS NOT NULL AND CryoSleep IS NOT NULL
),
c AS (SELECT Age, count(*) AS n, count(*) FILTER (WHERE CryoSleep) AS pos FROM r GROUP BY Age),
s AS (
  SELECT Age, lead(Age) OVER (ORDER BY Age) AS nxt,
         sum(n) OVER (ORDER BY Age ROWS UNBOUNDED PRECEDING) AS nl,
         sum(pos) OVER (ORDER BY Age ROWS UNBOUNDED PRECEDING) AS pl,
         sum(n) OVER () AS nt, sum(pos) OVER () AS pt
  FROM c
),
e AS (
  SELECT (Age + nxt) / 2 AS threshold, nl, nt - nl AS nr, pl / nl AS sl, (pt - pl) / (nt - nl) AS sr, nt FROM s
  WHERE nxt IS NOT NULL
),
h AS (
  SELECT *,
    (CASE WHEN sl > 0 THEN -sl * log2(sl) ELSE 0 END + CASE WHEN sl < 1 THEN -(1 - sl) * log2(1 - sl) ELSE 0 END) AS hl,
    (CASE WHEN sr > 0 THEN -sr * log2(sr) ELSE 0 END + CASE WHEN sr < 1 THEN -(1 - sr) * log2(1 - sr) ELSE 0 END) AS hr
  FROM e
)
SELECT threshold, nl::BIGINT AS n_left, nr::BIGINT AS n_right, sl AS sleep_share_left, sr AS sleep_share_right,
       (nl * hl + nr * hr) / nt AS cost
FROM h ORDER BY cost, threshold LIMIT 1
