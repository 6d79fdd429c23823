SELECT 25 * floor(price / 25)::BIGINT AS price_range_start, count(*) AS bookings,
       count(DISTINCT flight_id) AS flights, sum(price)::DECIMAL(18, 2) AS revenue,
       100 * sum(count(*)) OVER (ORDER BY price_range_start) / sum(count(*)) OVER () AS cumulative_bookings_pct
FROM ticket
GROUP BY price_range_start
