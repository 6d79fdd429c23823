WITH offered AS (
    SELECT *, 'flight' AS taken_from FROM flight
    UNION ALL BY NAME
    SELECT *, 'flight_revision' AS taken_from FROM flight_revision
)
SELECT flight_id, flightno, strftime(departure, '%Y%m%d')::INT AS departure_date_key, departure, arrival,
       airline_id, airplane_id, taken_from
FROM offered
WHERE airline_id IN (SELECT airline_id FROM airline) AND airplane_id IN (SELECT airplane_id FROM airplane)
  AND from_airport IN (SELECT airport_id FROM airport) AND to_airport IN (SELECT airport_id FROM airport)
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY revision_id NULLS FIRST) = 1
