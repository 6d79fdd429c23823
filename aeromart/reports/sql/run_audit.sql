WITH traffic AS (
    SELECT count(DISTINCT (instant::DATE, airport_id)) FROM movement
    WHERE instant >= (SELECT first_day FROM source_span)
)
SELECT 1::BIGINT AS run_id, 'SUCCESS' AS status, first_day AS loaded_from_date, last_day AS loaded_to_date,
       (SELECT count(*) FROM loaded_flight) AS rows_fact_flight,
       (SELECT count(*) FROM fare) AS rows_fact_booking_by_flight,
       (FROM traffic) AS rows_fact_daily_airport_traffic,
       (SELECT count(*) FROM reading WHERE log_date BETWEEN first_day AND last_day) AS rows_fact_weather
FROM source_span
UNION ALL
SELECT 2, 'SUCCESS', first_day, last_day, 0, 0, (FROM traffic), 0 FROM source_span
