SELECT airport_id AS airport_key, * FROM described_airport
