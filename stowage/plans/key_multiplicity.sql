-- Rows, distinct keys, highest multiplicity and number of repeated keys, all rows as stored.
WITH k AS (SELECT PassengerId, count(*) AS c FROM passengers_train GROUP BY PassengerId)
SELECT sum(c)::BIGINT AS "rows", count(*) AS keys, max(c) AS max_count,
       count(*) FILTER (WHERE c > 1) AS repeated_keys
FROM k
