WITH revised AS (
    SELECT * FROM flight ANTI JOIN flight_revision USING (flight_id)
    UNION ALL
    SELECT * EXCLUDE (revision_id) FROM latest_flight_revision
),
sales AS (
    SELECT flight_id, count(*) AS bookings, sum(price) AS revenue FROM booking GROUP BY flight_id
)
SELECT flight_id, r.flightno, r.from_airport AS from_airport_id, r.to_airport AS to_airport_id, r.departure, r.arrival,
       r.airline_id, r.airplane_id,
       CASE WHEN old.flight_id IS NULL THEN 'inserted'
            WHEN (r.flightno, r.from_airport, r.to_airport, r.departure, r.arrival, r.airline_id, r.airplane_id)
               = (old.flightno, old.from_airport, old.to_airport, old.departure, old.arrival, old.airline_id,
                  old.airplane_id) THEN 'unchanged'
            ELSE 'updated' END AS outcome,
       airplane.capacity, coalesce(bookings, 0) AS bookings, coalesce(revenue, 0)::DECIMAL(18, 2) AS revenue,
       if(sales.bookings > 0, strftime(r.departure, '%Y%m%d')::INT, NULL) AS booking_date_key
FROM revised r
JOIN airplane ON airplane.airplane_id = r.airplane_id
LEFT JOIN loaded_flight old USING (flight_id)
LEFT JOIN sales USING (flight_id)
WHERE r.departure::DATE <= (SELECT last_day FROM source_span) AND r.airline_id IN (SELECT airline_id FROM airline)
  AND r.from_airport IN (SELECT airport_id FROM airport) AND r.to_airport IN (SELECT airport_id FROM airport)
