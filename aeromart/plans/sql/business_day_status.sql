WITH business_day AS (
    SELECT departure::DATE AS business_date, count(*) AS source_flights FROM flight GROUP BY ALL
)
SELECT business_date,
       if(business_date + INTERVAL 27 HOUR <= (SELECT clock FROM source_span), 'CLOSED', 'OPEN') AS status,
       if(business_date + INTERVAL 27 HOUR <= (SELECT clock FROM source_span), business_date + INTERVAL 27 HOUR, NULL)
           AS closed_at,
       source_flights,
       (SELECT count(*) FROM weatherdata WHERE log_date = business_date) AS source_weather_rows
FROM business_day
