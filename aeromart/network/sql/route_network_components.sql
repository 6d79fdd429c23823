WITH RECURSIVE link AS (
    SELECT from_airport AS a, to_airport AS b FROM loaded_flight
    UNION
    SELECT to_airport, from_airport FROM loaded_flight
),
-- Only an airport without a smaller neighbour can be the smallest of its component.
reach AS (
    SELECT airport_id, airport_id AS seed FROM airport WHERE airport_id NOT IN (SELECT a FROM link WHERE b < a)
    UNION
    SELECT b, seed FROM reach JOIN link ON a = airport_id WHERE b > seed
),
member AS (
    SELECT airport_id, min(seed) AS component_id,
           (SELECT count(*) FROM loaded_flight WHERE from_airport = airport_id) AS flights
    FROM reach GROUP BY airport_id
)
SELECT airport_id, component_id, count(*) OVER component AS component_airports,
       (sum(flights) OVER component)::BIGINT AS component_flights
FROM member
WINDOW component AS (PARTITION BY component_id)
