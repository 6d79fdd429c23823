WITH label AS (
    SELECT 1 AS run, airport_id, airport_label FROM described_airport
    UNION ALL
    SELECT 2, airport_id, airport_label FROM revised_airport
),
offered AS (
    SELECT *, if(departure::DATE < (SELECT last_day FROM source_span), 1, 2) AS own_run,
           airline_id IN (SELECT airline_id FROM airline) AND airplane_id IN (SELECT airplane_id FROM airplane) AS known
    FROM flight
)
SELECT from_airport AS from_airport_id, to_airport AS to_airport_id, min(a.run)::BIGINT AS added_by_run,
       arg_min(a.airport_label || ' -> ' || b.airport_label, a.run) AS route_label,
       count(*) FILTER (known AND a.run = own_run) AS stored_flights
FROM offered
JOIN label a ON a.airport_id = from_airport AND a.run >= own_run
JOIN label b ON b.airport_id = to_airport AND b.run = a.run
GROUP BY from_airport, to_airport
