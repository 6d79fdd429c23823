WITH first_month AS (
    SELECT *, (first_day + INTERVAL 1 MONTH)::DATE - 1 AS month_end FROM source_span
),
run AS (
    SELECT unnest([1, 2])::BIGINT AS run_id, first_day,
           unnest([month_end, month_end + (last_day > month_end)::INT]) AS mark
    FROM first_month
),
in_window AS (
    SELECT run_id, flight_id, from_airport, to_airport, arrival FROM flight JOIN run ON departure::DATE <= mark
),
touched_day AS (
    SELECT run_id, arrival::DATE AS day FROM in_window UNION SELECT run_id, unnest([first_day, mark]) FROM run
),
stored_row AS (
    SELECT run_id, 'dim_date' AS table_name, max(day) - min(day) + 1 AS size, 0 AS amount FROM touched_day GROUP BY 1
    UNION ALL SELECT run_id, 'dim_airport', 1, 0 FROM run, airport
    UNION ALL SELECT run_id, 'dim_airline', 1, 0 FROM run, airline
    UNION ALL SELECT run_id, 'dim_airplane', 1, 0 FROM run, airplane
    UNION ALL SELECT run_id, 'dim_route', 1, 0 FROM route JOIN run ON first_flown <= mark
    UNION ALL SELECT run_id, 'fact_flight', 1, 0 FROM loaded_flight JOIN in_window USING (flight_id)
    UNION ALL SELECT run_id, 'fact_booking_by_flight', 1, total_revenue FROM fare JOIN in_window USING (flight_id)
    UNION ALL SELECT run_id, 'fact_daily_airport_traffic', count(DISTINCT (instant::DATE, airport_id)),
                     sum(revenue) FILTER (side = 'departure')
              FROM movement JOIN in_window USING (flight_id) GROUP BY run_id
    UNION ALL SELECT run_id, 'fact_weather', 1, 0 FROM reading JOIN run ON log_date BETWEEN first_day AND mark
    UNION ALL SELECT run_id, 'source_business_day_status', (SELECT count(DISTINCT departure::DATE) FROM flight), 0
              FROM run
    UNION ALL SELECT run_id, unnest(['etl_control', 'etl_run_log']), unnest([1, run_id]), 0 FROM run
    UNION ALL SELECT run_id, unnest(['dim_airport', 'dim_airline', 'dim_airplane', 'dim_route', 'fact_flight',
                                     'fact_booking_by_flight', 'fact_daily_airport_traffic', 'fact_weather']), 0, 0
              FROM run
)
SELECT run_id, table_name, sum(size)::BIGINT AS row_count,
       if(table_name IN ('fact_booking_by_flight', 'fact_daily_airport_traffic'), sum(amount), NULL)::DECIMAL(18, 2)
           AS revenue
FROM stored_row
GROUP BY run_id, table_name
