-- Leaves out times and messages.
WITH initial AS (
    SELECT *, (first_day + INTERVAL 1 MONTH)::DATE AS next_day FROM source_span
),
run AS (
    SELECT 1::BIGINT AS run_id, first_day AS lo, next_day - 1 AS hi FROM initial
    UNION ALL SELECT 2, NULL, NULL
    UNION ALL SELECT 3, if(next_day <= last_day, next_day, NULL), if(next_day <= last_day, next_day, NULL) FROM initial
),
loaded AS (
    SELECT *, greatest(hi, (SELECT max(arrival)::DATE FROM flight WHERE departure::DATE BETWEEN lo AND hi)) AS horizon
    FROM run
)
SELECT run_id, lo AS loaded_from_date, hi AS loaded_to_date, if(lo IS NULL, 'SKIPPED', 'SUCCESS') AS status,
       (SELECT count(*) FROM loaded_flight WHERE departure_date BETWEEN lo AND hi) AS rows_fact_flight,
       (SELECT count(*) FROM flight_sales WHERE departure_date BETWEEN lo AND hi AND bookings > 0)
           AS rows_fact_booking_by_flight,
       (SELECT count(DISTINCT (instant::DATE, airport_id)) FROM movement
        WHERE departure_date <= hi AND instant::DATE BETWEEN lo AND horizon) AS rows_fact_daily_airport_traffic,
       (SELECT count(*) FROM reading WHERE log_date BETWEEN lo AND hi) AS rows_fact_weather
FROM loaded
