-- Leaves out the load's name and the time of the update.
WITH initial AS (
    SELECT *, (first_day + INTERVAL 3 MONTH)::DATE - 1 AS mark, last_day > mark AS loads FROM source_span
)
SELECT mark + 10 + INTERVAL 3 HOUR AS as_of, least(mark + 9, last_day) AS closed_until_date,
       mark + loads::INT AS last_loaded_date, (closed_until_date - last_loaded_date)::INT AS closed_days_waiting,
       3 AS initial_load_months, 1 AS batch_days, 3 AS safety_delay_hours,
       if(loads, 'SUCCESS', 'SKIPPED') AS last_status,
       if(loads, 'Loaded through ' || last_loaded_date, 'No newly closed business days available') AS last_message
FROM initial
