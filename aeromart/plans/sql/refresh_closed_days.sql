WITH initial AS (
    SELECT *, (first_day + INTERVAL 3 MONTH)::DATE - 1 AS mark FROM source_span
),
run AS (
    SELECT 1::BIGINT AS run_id, first_day AS from_day, mark AS to_day FROM initial
    UNION ALL
    SELECT step + 1, greatest(mark, least(mark + step - 1, last_day)) + 1, least(mark + step, last_day)
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS step FROM initial)
),
loaded AS (
    SELECT *, if(from_day <= to_day, from_day, NULL) AS lo, if(from_day <= to_day, to_day, NULL) AS hi,
           greatest(to_day, (SELECT max(arrival)::DATE FROM flight WHERE departure::DATE BETWEEN from_day AND to_day))
               AS horizon
    FROM run
)
SELECT run_id, if(lo IS NULL, 'SKIPPED', 'SUCCESS') AS status,
       from_day AS requested_from_date, to_day AS requested_to_date, lo AS loaded_from_date, hi AS loaded_to_date,
       (SELECT count(*) FROM loaded_flight WHERE departure_date BETWEEN lo AND hi) AS rows_fact_flight,
       (SELECT count(*) FROM flight_sales WHERE departure_date BETWEEN lo AND hi AND bookings > 0)
           AS rows_fact_booking_by_flight,
       (SELECT count(DISTINCT (instant::DATE, airport_id)) FROM movement
        WHERE departure_date <= hi AND instant::DATE BETWEEN lo AND horizon) AS rows_fact_daily_airport_traffic,
       (SELECT count(*) FROM reading WHERE log_date BETWEEN lo AND hi) AS rows_fact_weather
FROM loaded
