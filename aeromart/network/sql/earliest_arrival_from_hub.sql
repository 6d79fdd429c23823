WITH RECURSIVE usable AS (
    SELECT * FROM loaded_flight WHERE arrival > departure
),
hub AS (
    SELECT from_airport AS airport_id FROM usable GROUP BY ALL ORDER BY count(*) DESC, from_airport LIMIT 1
),
-- Every arrival with which some journey ends.
journey_end AS (
    SELECT to_airport AS airport_id, arrival FROM usable WHERE from_airport = (FROM hub)
    UNION
    SELECT f.to_airport, f.arrival
    FROM journey_end j JOIN usable f ON f.from_airport = j.airport_id AND f.departure >= j.arrival + INTERVAL 45 MINUTE
)
SELECT airport_id, (FROM hub) AS hub_airport_id, min(arrival) AS earliest_arrival
FROM journey_end
WHERE airport_id <> (FROM hub)
GROUP BY airport_id
