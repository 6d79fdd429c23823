SELECT country, side, row_number() OVER (PARTITION BY country, side ORDER BY count(*) DESC, airport_id)::INT AS rank_no,
       airport_id, count(*) AS flights, sum(bookings)::BIGINT AS bookings, sum(revenue)::DECIMAL(18, 2) AS revenue
FROM movement JOIN airport_country USING (airport_id)
GROUP BY country, side, airport_id
QUALIFY rank_no <= 3
