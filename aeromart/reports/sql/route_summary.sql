WITH leader AS (
    SELECT from_airport, to_airport, airline_id AS top_airline_id
    FROM flight_sales
    GROUP BY from_airport, to_airport, airline_id
    QUALIFY row_number() OVER (PARTITION BY from_airport, to_airport ORDER BY sum(revenue) DESC, airline_id) = 1
),
middle AS (
    SELECT from_airport, to_airport, median((price * 100)::BIGINT) / 100 AS median_price FROM ticket GROUP BY ALL
)
SELECT from_airport AS from_airport_id, to_airport AS to_airport_id, count(*) AS flights,
       count(DISTINCT airline_id) AS airlines, sum(s.bookings)::BIGINT AS bookings,
       sum(revenue)::DECIMAL(18, 2) AS revenue,
       100 * sum(s.bookings) / nullif(sum(capacity) FILTER (s.bookings > 0), 0) AS load_factor_pct,
       median_price, top_airline_id
FROM flight_sales s JOIN leader USING (from_airport, to_airport) LEFT JOIN middle USING (from_airport, to_airport)
GROUP BY ALL
