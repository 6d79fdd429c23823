WITH due AS (
    SELECT first_day, (clock - INTERVAL 27 HOUR)::DATE AS closed_until_date FROM source_span
),
batch AS (
    SELECT *, least(from_date + 6, closed_until_date) AS to_date
    FROM (SELECT *, unnest(generate_series(first_day, closed_until_date, INTERVAL 7 DAY))::DATE AS from_date FROM due)
)
SELECT row_number() OVER (ORDER BY from_date)::INT AS batch_no, from_date, to_date, closed_until_date,
       (closed_until_date - from_date + 1)::INT AS days_pending,
       (SELECT count(*) FROM flight WHERE departure::DATE BETWEEN from_date AND to_date) AS source_flights,
       (SELECT count(*) FROM booking JOIN flight USING (flight_id) WHERE departure::DATE BETWEEN from_date AND to_date)
           AS source_bookings,
       (SELECT count(*) FROM weatherdata WHERE log_date BETWEEN from_date AND to_date) AS source_weather_rows
FROM batch
