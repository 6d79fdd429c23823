SELECT airline_id AS airline_key, airline_id, iata, airlinename AS airline_name, base_airport AS base_airport_id,
       (SELECT airport_label FROM described_airport WHERE airport_id = base_airport) AS base_airport_label
FROM airline
