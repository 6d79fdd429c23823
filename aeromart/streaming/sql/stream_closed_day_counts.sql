WITH on_time AS (
    SELECT departure, departure::DATE AS business_date, business_date + INTERVAL 27 HOUR AS closed_at
    FROM flight
    WHERE received_at < closed_at
)
SELECT business_date, closed_at, count(*) AS source_flights
FROM on_time
WHERE closed_at <= (SELECT max(departure) FROM on_time)
GROUP BY ALL
