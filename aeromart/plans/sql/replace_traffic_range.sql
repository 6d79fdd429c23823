WITH replaced AS (
    SELECT strftime(max(departure)::DATE - 29, '%Y%m%d')::INT AS lo, strftime(max(arrival), '%Y%m%d')::INT AS hi
    FROM flight
),
revised AS (
    SELECT * FROM flight ANTI JOIN flight_revision USING (flight_id)
    UNION ALL
    SELECT * EXCLUDE (revision_id) FROM latest_flight_revision
),
revised_movement AS (
    SELECT flight_id, unnest([true, false]) AS departs, unnest([from_airport, to_airport]) AS airport_id,
           strftime(unnest([departure, arrival]), '%Y%m%d')::INT AS date_key
    FROM revised
    WHERE airline_id IN (SELECT airline_id FROM airline) AND airplane_id IN (SELECT airplane_id FROM airplane)
      AND from_airport IN (SELECT airport_id FROM airport) AND to_airport IN (SELECT airport_id FROM airport)
)
SELECT * FROM daily_traffic ANTI JOIN replaced ON date_key BETWEEN lo AND hi
UNION ALL
SELECT date_key, airport_id,
       count(DISTINCT flight_id) FILTER (departs), count(DISTINCT flight_id) FILTER (NOT departs),
       count(price) FILTER (departs), count(price) FILTER (NOT departs),
       coalesce(sum(price) FILTER (departs), 0)::DECIMAL(18, 2),
       coalesce(sum(price) FILTER (NOT departs), 0)::DECIMAL(18, 2)
FROM revised_movement LEFT JOIN booking USING (flight_id) JOIN replaced ON date_key BETWEEN lo AND hi
GROUP BY date_key, airport_id
