SELECT row_number() OVER (ORDER BY sum(revenue) DESC, min(g.country))::INT AS rank_no, min(g.country) AS country,
       (count(*) FILTER (side = 'departure'))::DOUBLE AS departure_flights,
       (count(*) FILTER (side = 'arrival'))::DOUBLE AS arrival_flights,
       count(*)::DOUBLE AS total_flights, sum(bookings)::DOUBLE AS total_bookings,
       sum(revenue)::DECIMAL(18, 2)::DOUBLE AS total_revenue
FROM movement JOIN airport_geo g USING (airport_id)
WHERE g.country IS NOT NULL
GROUP BY lower(strip_accents(g.country))
QUALIFY rank_no <= 10
