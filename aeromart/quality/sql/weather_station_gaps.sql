SELECT station, lag(instant) OVER (PARTITION BY station ORDER BY instant) AS gap_start, instant AS gap_end,
       date_sub('minute', gap_start, gap_end) AS gap_minutes
FROM (
    SELECT station, log_date + try_cast(log_time AS TIME) AS instant FROM weatherdata
    WHERE regexp_full_match(log_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
)
QUALIFY gap_end > gap_start + INTERVAL 3 HOUR
