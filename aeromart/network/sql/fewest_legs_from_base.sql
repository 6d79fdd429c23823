WITH RECURSIVE reached (airline_id, airport_id, legs) USING KEY (airline_id, airport_id) AS (
    SELECT airline_id, base_airport, 0 FROM airline WHERE base_airport IN (SELECT airport_id FROM airport)
    UNION ALL
    SELECT DISTINCT f.airline_id, f.to_airport, reached.legs + 1
    FROM reached
    JOIN loaded_flight f ON f.airline_id = reached.airline_id AND f.from_airport = reached.airport_id
    ANTI JOIN recurring.reached known ON known.airline_id = f.airline_id AND known.airport_id = f.to_airport
)
SELECT * FROM reached
