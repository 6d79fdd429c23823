WITH sales AS (
    SELECT departure_date AS business_date, count(*) AS flights, sum(bookings) AS bookings, sum(revenue) AS revenue
    FROM flight_sales GROUP BY ALL
),
sky AS (
    SELECT log_date AS business_date, count(DISTINCT station) AS stations, count(*) AS readings,
           count(weather) AS described, sum(wind)::DOUBLE / count(*) AS mean_wind
    FROM reading GROUP BY ALL
)
SELECT business_date, coalesce(flights, 0) AS flights, coalesce(bookings, 0)::BIGINT AS bookings,
       coalesce(revenue, 0)::DECIMAL(18, 2) AS revenue, coalesce(stations, 0) AS stations,
       coalesce(readings, 0) AS readings, coalesce(described, 0) AS readings_with_weather, mean_wind
FROM sales FULL JOIN sky USING (business_date)
