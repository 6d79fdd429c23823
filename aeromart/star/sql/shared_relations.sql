-- Relations that the other statements build on.
WITH source_span AS (
    SELECT min(departure)::DATE AS first_day, max(departure)::DATE AS last_day, max(departure) AS clock
    FROM flight
),
departure_day AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day FROM source_span
),
calendar_day AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
    FROM (
        SELECT min(least(departure, arrival))::DATE AS first_day, max(greatest(departure, arrival))::DATE AS last_day
        FROM flight
    )
),
described_airport AS (
    SELECT *, coalesce(iata, icao) || ' - ' || airport_name AS airport_label
    FROM airport LEFT JOIN airport_geo USING (airport_id)
),
airport_country AS (
    SELECT airport_id, min(country) OVER (PARTITION BY lower(strip_accents(country))) AS country
    FROM airport_geo
    WHERE country IS NOT NULL
),
route AS (
    SELECT from_airport, to_airport, min(departure)::DATE AS first_flown
    FROM flight
    WHERE from_airport IN (SELECT airport_id FROM airport) AND to_airport IN (SELECT airport_id FROM airport)
    GROUP BY ALL
),
loaded_flight AS (
    SELECT flight.*, capacity, type_id, departure::DATE AS departure_date, arrival::DATE AS arrival_date,
           date_sub('minute', departure, arrival)::INT AS duration_minutes
    FROM flight JOIN airplane USING (airplane_id) JOIN route USING (from_airport, to_airport)
    WHERE flight.airline_id IN (SELECT airline_id FROM airline)
),
ticket AS (
    SELECT * FROM booking JOIN loaded_flight USING (flight_id)
),
-- average_price is rounded in whole cents, halves away from zero, because DuckDB divides as doubles.
fare AS (
    SELECT flight_id, count(*) AS booking_count, count(seat) AS booked_seat_count,
           sum(price)::DECIMAL(18, 2) AS total_revenue,
           (sign(sum(price)) * (((abs(sum(price)) * 200)::BIGINT + count(*)) // (2 * count(*))) * 0.01)
               ::DECIMAL(10, 2) AS average_price,
           min(price) AS min_price, max(price) AS max_price
    FROM ticket
    GROUP BY flight_id
),
flight_sales AS (
    SELECT loaded_flight.*, coalesce(booking_count, 0) AS bookings, coalesce(total_revenue, 0) AS revenue
    FROM loaded_flight LEFT JOIN fare USING (flight_id)
),
movement AS (
    SELECT 'departure' AS side, from_airport AS airport_id, departure AS instant, * FROM flight_sales
    UNION ALL
    SELECT 'arrival', to_airport, arrival, * FROM flight_sales
),
daily_traffic AS (
    SELECT strftime(instant, '%Y%m%d')::INT AS date_key, airport_id,
           count(*) FILTER (side = 'departure') AS departure_flights,
           count(*) FILTER (side = 'arrival') AS arrival_flights,
           sum(if(side = 'departure', bookings, 0))::BIGINT AS departure_bookings,
           sum(if(side = 'arrival', bookings, 0))::BIGINT AS arrival_bookings,
           sum(if(side = 'departure', revenue, 0))::DECIMAL(18, 2) AS departure_revenue,
           sum(if(side = 'arrival', revenue, 0))::DECIMAL(18, 2) AS arrival_revenue
    FROM movement
    GROUP BY ALL
),
map_point AS (
    SELECT min(a.airport_label) AS airport_label, min(a.airport_name) AS airport_name, min(a.city) AS city,
           min(a.country) AS country, min(a.iata) AS iata, latitude, longitude,
           count(*) FILTER (side = 'departure') AS departure_flights,
           count(*) FILTER (side = 'arrival') AS arrival_flights,
           count(*) AS total_flights, sum(bookings)::BIGINT AS total_bookings,
           sum(revenue)::DECIMAL(18, 2) AS total_revenue
    FROM movement JOIN described_airport a USING (airport_id)
    WHERE latitude + longitude IS NOT NULL
    GROUP BY latitude, longitude,
             [lower(strip_accents(text)) FOR text IN [a.airport_label, a.airport_name, a.city, a.country, a.iata]]
),
ranked_airline AS (
    SELECT row_number() OVER (ORDER BY sum(revenue) DESC, min(airlinename), min(iata))::INT AS rank_no,
           min(airlinename) AS airline_name, min(iata) AS airline_iata, count(*) AS flights,
           sum(bookings)::BIGINT AS bookings, (sum(revenue) * 100)::BIGINT AS cents,
           sum(duration_minutes)::BIGINT AS minutes, sum(capacity)::BIGINT AS seats
    FROM flight_sales JOIN airline USING (airline_id)
    WHERE flight_sales.bookings > 0
    GROUP BY lower(strip_accents(airlinename)), lower(strip_accents(iata))
),
reading AS (
    SELECT * FROM weatherdata
    QUALIFY row_number() OVER (
        PARTITION BY log_date, log_time, station
        ORDER BY temp_c, humidity, airpressure, wind, weather NULLS FIRST, winddirection
    ) = 1
),
latest_airport_revision AS (
    SELECT *, coalesce(iata, icao) || ' - ' || airport_name AS airport_label FROM airport_revision
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY changed_at DESC, revision_id DESC) = 1
),
revised_airport AS (
    SELECT * FROM described_airport ANTI JOIN airport_revision USING (airport_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (revision_id, changed_at) FROM latest_airport_revision
),
latest_flight_revision AS (
    SELECT * FROM flight_revision
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY received_at DESC, revision_id DESC) = 1
),
corrected_booking AS (
    SELECT *, false AS corrected FROM booking ANTI JOIN booking_correction USING (booking_id)
    UNION ALL
    SELECT booking_id, flight_id, seat, passenger_id, price, true FROM booking_correction
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC, correction_id DESC) = 1
        AND change_type <> 'DELETE'
)
