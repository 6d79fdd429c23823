SELECT strftime(log_date, '%Y%m%d')::INT AS date_key, log_time AS weather_time, station, temp_c AS temperature,
       humidity, airpressure, wind, weather, winddirection
FROM reading
WHERE log_date IN (SELECT day FROM departure_day)
