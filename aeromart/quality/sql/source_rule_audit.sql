SELECT 'length' AS kind, 'airport.iata' AS subject, count(*) AS rows_checked,
       count(*) FILTER (length(iata) > 3) AS violations FROM airport
UNION ALL SELECT 'length', 'airport.icao', count(*), count(*) FILTER (length(icao) > 4) FROM airport
UNION ALL SELECT 'length', 'airport.airport_name', count(*), count(*) FILTER (length(airport_name) > 50) FROM airport
UNION ALL SELECT 'length', 'airport_geo.city', count(*), count(*) FILTER (length(city) > 50) FROM airport_geo
UNION ALL SELECT 'length', 'airport_geo.country', count(*), count(*) FILTER (length(country) > 50) FROM airport_geo
UNION ALL SELECT 'length', 'airline.iata', count(*), count(*) FILTER (length(iata) > 2) FROM airline
UNION ALL SELECT 'length', 'airline.airlinename', count(*), count(*) FILTER (length(airlinename) > 30) FROM airline
UNION ALL SELECT 'length', 'airplane_type.type_identifier', count(*), count(*) FILTER (length(type_identifier) > 50)
          FROM airplane_type
UNION ALL SELECT 'length', 'flight.flightno', count(*), count(*) FILTER (length(flightno) > 8) FROM flight
UNION ALL SELECT 'length', 'weatherdata.weather', count(*), count(*) FILTER (length(weather) > 40) FROM weatherdata
UNION ALL SELECT 'unsigned', 'airplane.capacity', count(*), count(*) FILTER (capacity < 0) FROM airplane
UNION ALL SELECT 'parent', 'flight.airline_id', count(*), count(*) - count(p.airline_id)
          FROM flight f LEFT JOIN airline p ON p.airline_id = f.airline_id
UNION ALL SELECT 'parent', 'flight.airplane_id', count(*), count(*) - count(p.airplane_id)
          FROM flight f LEFT JOIN airplane p ON p.airplane_id = f.airplane_id
UNION ALL SELECT 'parent', 'flight.from_airport', count(*), count(*) - count(airport_id)
          FROM flight LEFT JOIN airport ON airport_id = from_airport
UNION ALL SELECT 'parent', 'flight.to_airport', count(*), count(*) - count(airport_id)
          FROM flight LEFT JOIN airport ON airport_id = to_airport
UNION ALL SELECT 'parent', 'booking.flight_id', count(*), count(*) - count(p.flight_id)
          FROM booking b LEFT JOIN flight p ON p.flight_id = b.flight_id
UNION ALL SELECT 'unique', 'weatherdata', count(*), count(*) - count(DISTINCT (log_date, log_time, station))
          FROM weatherdata
