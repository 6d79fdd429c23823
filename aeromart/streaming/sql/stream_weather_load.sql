SELECT strftime(log_date, '%Y%m%d')::INT AS date_key, log_time AS weather_time, station, temp_c AS temperature,
       humidity, airpressure, wind, weather, winddirection
FROM weatherdata
QUALIFY row_number() OVER (
    PARTITION BY log_date, log_time, station
    ORDER BY received_at, temp_c, humidity, airpressure, wind, weather NULLS FIRST, winddirection
) = 1
