SELECT airline_id, month_start, is_weekend, count(*) AS flights, count(DISTINCT (from_airport, to_airport)) AS routes,
       sum(bookings)::BIGINT AS bookings, sum(revenue)::DECIMAL(18, 2) AS revenue
FROM (
    SELECT *, date_trunc('month', departure)::DATE AS month_start, isodow(departure) >= 6 AS is_weekend
    FROM flight_sales
)
GROUP BY CUBE (airline_id, month_start, is_weekend)
HAVING flights > 0
