SELECT flight_id, departure_date, airlinename AS airline_name,
       a.airport_label || ' -> ' || b.airport_label AS route_label,
       type_identifier, capacity, duration_minutes, bookings, revenue::DECIMAL(18, 2) AS revenue,
       if(capacity > 0, 100 * bookings / capacity, NULL) AS load_factor_pct,
       2 * 6371 * asin(sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ^ 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ^ 2
       )) AS distance_km
FROM flight_sales
JOIN airline USING (airline_id)
LEFT JOIN airplane_type USING (type_id)
JOIN described_airport a ON a.airport_id = from_airport
JOIN described_airport b ON b.airport_id = to_airport
