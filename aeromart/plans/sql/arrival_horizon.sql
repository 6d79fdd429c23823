SELECT day AS business_date, count(flight_id) AS flights, count(*) FILTER (arrival::DATE > day) AS overnight_flights,
       greatest(day, max(arrival)::DATE) AS horizon_date, (horizon_date - day)::INT AS extra_days
FROM departure_day LEFT JOIN flight ON departure::DATE = day
GROUP BY day
