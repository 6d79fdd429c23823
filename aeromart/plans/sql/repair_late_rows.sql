WITH late_reading AS (
    SELECT log_date FROM weatherdata
    GROUP BY log_date, log_time, station
    HAVING min(received_at) >= log_date + INTERVAL 27 HOUR
),
timed AS (
    SELECT *, received_at >= departure_date + INTERVAL 27 HOUR AS late FROM flight_sales
),
gain AS (
    SELECT day AS business_date, count(*) FILTER (late) AS added_flights,
           sum(if(late, bookings, 0))::BIGINT AS added_bookings,
           sum(if(late, revenue, 0))::DECIMAL(18, 2) AS added_revenue,
           (SELECT count(*) FROM late_reading WHERE log_date = day) AS added_weather_rows,
           count(flight_id) AS flights_after
    FROM departure_day LEFT JOIN timed ON departure_date = day
    GROUP BY day
)
SELECT * FROM gain WHERE added_flights + added_weather_rows > 0
