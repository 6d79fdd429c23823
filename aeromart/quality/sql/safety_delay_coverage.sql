WITH timed AS (
    SELECT 'flight' AS feed, departure::DATE AS day, received_at AS instant FROM flight
    UNION ALL SELECT 'weatherdata', log_date, received_at FROM weatherdata
    UNION ALL SELECT 'booking_correction', departure::DATE, changed_at
              FROM booking_correction JOIN flight USING (flight_id)
),
choice AS (
    SELECT feed, unnest(range(25))::INT AS delay_hours
    FROM (SELECT unnest(['flight', 'weatherdata', 'booking_correction']) AS feed)
)
SELECT feed, delay_hours, count(day) AS total_rows,
       count(*) FILTER (instant >= day + to_hours(24 + delay_hours)) AS late_rows,
       count(DISTINCT day) FILTER (instant >= day + to_hours(24 + delay_hours)) AS days_affected
FROM choice LEFT JOIN timed USING (feed)
GROUP BY feed, delay_hours
