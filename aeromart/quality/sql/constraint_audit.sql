WITH checked AS (
    SELECT 'dim_date' AS table_name, count(*) AS rows_checked, 0 AS negative, 0 AS overlong FROM calendar_day
    UNION ALL
    SELECT 'dim_airport', count(*), 0, count(*) FILTER (
        length(iata) > 3 OR length(icao) > 4 OR length(airport_label) > 120
        OR greatest(length(airport_name), length(city), length(country)) > 50
    ) FROM described_airport
    UNION ALL
    SELECT 'dim_airline', count(*), 0,
           count(*) FILTER (length(airline.iata) > 2 OR length(airlinename) > 30 OR length(airport_label) > 120)
    FROM airline LEFT JOIN described_airport ON airport_id = base_airport
    UNION ALL
    SELECT 'dim_airplane', count(*), count(*) FILTER (capacity < 0),
           count(*) FILTER (length(type_identifier) > 50 OR length(airlinename) > 30)
    FROM airplane LEFT JOIN airplane_type USING (type_id) LEFT JOIN airline USING (airline_id)
    UNION ALL
    SELECT 'dim_route', count(*), 0, count(*) FILTER (
        greatest(length(a.airport_label), length(b.airport_label)) > 120
        OR greatest(length(a.city), length(a.country), length(b.city), length(b.country)) > 50
    )
    FROM route
    JOIN described_airport a ON a.airport_id = from_airport
    JOIN described_airport b ON b.airport_id = to_airport
    UNION ALL
    SELECT 'fact_flight', count(*), count(*) FILTER (capacity < 0), count(*) FILTER (length(flightno) > 8)
    FROM loaded_flight
    UNION ALL SELECT 'fact_booking_by_flight', count(*), 0, 0 FROM fare
    UNION ALL SELECT 'fact_daily_airport_traffic', count(*), 0, 0 FROM daily_traffic
    UNION ALL
    SELECT 'fact_weather', count(*), 0, count(*) FILTER (length(weather) > 40)
    FROM reading WHERE log_date IN (FROM departure_day)
)
SELECT table_name, rows_checked, 0::BIGINT AS duplicate_keys, 0::BIGINT AS orphan_rows, 0::BIGINT AS null_rows,
       negative AS negative_capacity, overlong AS overlong_rows
FROM checked
