SELECT from_airport AS from_airport_id, to_airport AS to_airport_id, count(*) AS estimated_bookings,
       (sum(count(*)) OVER ())::BIGINT AS total_bookings
FROM ticket
GROUP BY from_airport, to_airport
QUALIFY estimated_bookings >= 0.0015 * total_bookings
