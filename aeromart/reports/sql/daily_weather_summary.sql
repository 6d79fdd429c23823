WITH most_reported AS (
    SELECT station, log_date, lower(trim(weather, ' ')) AS main_weather
    FROM reading
    WHERE main_weather <> ''
    GROUP BY station, log_date, main_weather
    QUALIFY row_number() OVER (PARTITION BY station, log_date ORDER BY count(*) DESC, main_weather) = 1
)
SELECT station, log_date, count(*) AS readings, min(measured) AS min_temp_c, max(measured) AS max_temp_c,
       sum(measured)::DOUBLE / count(measured) AS mean_temp_c, sum(humidity)::DOUBLE / count(*) AS mean_humidity,
       max(wind) AS max_wind, main_weather
FROM (SELECT *, nullif(temp_c, -99.9) AS measured FROM reading) LEFT JOIN most_reported USING (station, log_date)
GROUP BY station, log_date, main_weather
