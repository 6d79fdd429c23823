-- Leaves out the generated keys.
SELECT from_airport AS from_airport_id, to_airport AS to_airport_id,
       if(first_flown < (SELECT first_day + INTERVAL 1 MONTH FROM source_span), 1, 2) AS first_load
FROM route
