WITH seated AS (
    SELECT flight_id, capacity, nullif(upper(trim(seat, ' ')), '') AS place,
           count(*) OVER (PARTITION BY flight_id, place) AS holders
    FROM ticket
)
SELECT flight_id, capacity, count(*) AS bookings, greatest(count(*) - capacity, 0) AS excess_bookings,
       count(*) - count(place) AS unassigned, count(DISTINCT place) FILTER (holders > 1) AS double_sold_seats
FROM seated
GROUP BY flight_id, capacity
HAVING excess_bookings > 0 OR double_sold_seats > 0
