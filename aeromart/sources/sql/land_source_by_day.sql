SELECT 'flight' AS source_table, departure::DATE AS business_date, count(*) AS row_count,
       NULL::DECIMAL(18, 2) AS revenue
FROM flight GROUP BY business_date
UNION ALL
SELECT 'booking', departure::DATE, count(*), sum(price)::DECIMAL(18, 2)
FROM booking LEFT JOIN flight USING (flight_id) GROUP BY departure::DATE
UNION ALL
SELECT 'weatherdata', log_date, count(*), NULL FROM weatherdata GROUP BY log_date
