WITH pair AS (
    SELECT DISTINCT from_airport, to_airport FROM flight
),
label AS (
    SELECT 1 AS load_no, airport_id, airport_label FROM described_airport
    UNION ALL
    SELECT 2, airport_id, airport_label FROM revised_airport
)
SELECT 'airport' AS dimension, airport_id::VARCHAR AS natural_key, airport_label AS label FROM revised_airport
UNION ALL
SELECT 'airline', airline_id::VARCHAR, airport_label FROM airline LEFT JOIN revised_airport ON airport_id = base_airport
UNION ALL
SELECT 'airplane', airplane_id::VARCHAR, airlinename FROM airplane LEFT JOIN airline USING (airline_id)
UNION ALL
SELECT 'route', from_airport || '>' || to_airport, arg_min(a.airport_label || ' -> ' || b.airport_label, a.load_no)
FROM pair
JOIN label a ON a.airport_id = from_airport
JOIN label b ON b.airport_id = to_airport AND b.load_no = a.load_no
GROUP BY from_airport, to_airport
