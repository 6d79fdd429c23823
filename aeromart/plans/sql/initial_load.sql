WITH initial AS (
    SELECT first_day, (first_day + INTERVAL 3 MONTH)::DATE - 1 AS last_day FROM source_span
),
in_window AS (
    SELECT * FROM flight WHERE departure::DATE <= (SELECT last_day FROM initial)
),
touched_day AS (
    SELECT arrival::DATE AS day FROM in_window UNION SELECT unnest([first_day, last_day]) FROM initial
)
SELECT 'dim_date' AS table_name, max(day) - min(day) + 1 AS row_count FROM touched_day
UNION ALL SELECT 'dim_airport', count(*) FROM airport
UNION ALL SELECT 'dim_airline', count(*) FROM airline
UNION ALL SELECT 'dim_airplane', count(*) FROM airplane
UNION ALL SELECT 'dim_route', count(*) FROM route SEMI JOIN in_window USING (from_airport, to_airport)
UNION ALL SELECT 'fact_flight', count(*) FROM loaded_flight SEMI JOIN in_window USING (flight_id)
UNION ALL SELECT 'fact_booking_by_flight', count(*) FROM fare SEMI JOIN in_window USING (flight_id)
UNION ALL SELECT 'fact_daily_airport_traffic', count(DISTINCT (instant::DATE, airport_id))
          FROM movement SEMI JOIN in_window USING (flight_id)
UNION ALL SELECT 'fact_weather', count(*) FROM reading JOIN initial ON log_date BETWEEN first_day AND last_day
UNION ALL SELECT 'source_business_day_status', count(DISTINCT departure::DATE) FROM flight
UNION ALL SELECT unnest(['etl_control', 'etl_run_log']), 1
