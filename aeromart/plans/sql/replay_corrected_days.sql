WITH corrected AS (
    SELECT flight_id, count(*) AS bookings, sum(price) AS revenue FROM corrected_booking GROUP BY flight_id
),
replayed AS (
    SELECT side = 'departure' AS departs, airport_id, instant,
           coalesce(c.bookings, 0) AS bookings, coalesce(c.revenue, 0) AS revenue
    FROM movement m LEFT JOIN corrected c USING (flight_id)
)
SELECT strftime(instant, '%Y%m%d')::INT AS date_key, airport_id,
       count(*) FILTER (departs) AS departure_flights, count(*) FILTER (NOT departs) AS arrival_flights,
       sum(if(departs, bookings, 0))::BIGINT AS departure_bookings,
       sum(if(departs, 0, bookings))::BIGINT AS arrival_bookings,
       sum(if(departs, revenue, 0))::DECIMAL(18, 2) AS departure_revenue,
       sum(if(departs, 0, revenue))::DECIMAL(18, 2) AS arrival_revenue
FROM replayed
GROUP BY ALL
