-- Leaves out the generated route_key.
SELECT from_airport AS from_airport_id, to_airport AS to_airport_id,
       a.airport_label AS from_airport_label, b.airport_label AS to_airport_label,
       a.city AS from_city, a.country AS from_country, b.city AS to_city, b.country AS to_country,
       a.airport_label || ' -> ' || b.airport_label AS route_label
FROM route
JOIN described_airport a ON a.airport_id = from_airport
JOIN described_airport b ON b.airport_id = to_airport
