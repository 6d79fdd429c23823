SELECT a.country AS from_country, b.country AS to_country, a.country = b.country AS domestic, count(*) AS flights,
       sum(bookings)::BIGINT AS bookings, sum(revenue)::DECIMAL(18, 2) AS revenue,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY a.country) AS origin_share_pct
FROM flight_sales
JOIN airport_country a ON a.airport_id = from_airport
JOIN airport_country b ON b.airport_id = to_airport
GROUP BY a.country, b.country
