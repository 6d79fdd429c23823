WITH rejected AS (
    SELECT flight_id, departure::DATE AS departure_date,
           airline_id NOT IN (SELECT airline_id FROM airline) AS missing_airline,
           airplane_id NOT IN (SELECT airplane_id FROM airplane) AS missing_airplane,
           from_airport NOT IN (SELECT airport_id FROM airport) AS missing_from_airport,
           to_airport NOT IN (SELECT airport_id FROM airport) AS missing_to_airport
    FROM flight ANTI JOIN loaded_flight USING (flight_id)
)
SELECT rejected.*, count(price) AS bookings, coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue
FROM rejected LEFT JOIN booking USING (flight_id)
GROUP BY ALL
