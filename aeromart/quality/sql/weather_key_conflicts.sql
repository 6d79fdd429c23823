SELECT log_date, log_time, station, count(*) AS deliveries,
       count(DISTINCT (temp_c, humidity, airpressure, wind, weather, winddirection)) AS versions,
       versions > 1 AS conflicting, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM weatherdata
GROUP BY log_date, log_time, station
HAVING deliveries > 1
