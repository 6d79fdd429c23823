WITH span AS (
    SELECT airport_id, instant, count(*) OVER (
        PARTITION BY airport_id ORDER BY instant
        RANGE BETWEEN CURRENT ROW AND INTERVAL '59 minutes 59.999999 seconds' FOLLOWING
    ) AS inside
    FROM movement
)
SELECT airport_id, count(*) AS movements, max(inside) AS peak_movements,
       first(instant ORDER BY inside DESC, instant) AS peak_start
FROM span
GROUP BY airport_id
