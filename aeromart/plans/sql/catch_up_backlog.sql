WITH RECURSIVE run AS (
    SELECT 1::BIGINT AS run_id, true AS loads, first_day AS from_day,
           (first_day + INTERVAL 1 MONTH)::DATE - 1 AS mark, last_day
    FROM source_span
    UNION ALL
    SELECT run_id + 1, mark < last_day, mark + 1, greatest(mark, least(mark + 30, last_day)), last_day
    FROM run WHERE loads
)
SELECT run_id, if(loads, 'SUCCESS', 'SKIPPED') AS status,
       if(loads, from_day, NULL) AS loaded_from_date, if(loads, mark, NULL) AS loaded_to_date,
       if(run_id = 1, 0, last_day - mark)::INT AS closed_days_waiting,
       count(*) FILTER (departure_date >= from_day) AS rows_fact_flight,
       coalesce(sum(bookings), 0)::BIGINT AS stored_bookings,
       coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS stored_revenue
FROM run LEFT JOIN flight_sales ON departure_date <= mark
GROUP BY ALL
