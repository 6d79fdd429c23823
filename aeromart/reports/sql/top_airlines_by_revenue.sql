-- The three ratios are rounded in whole hundredths, halves away from zero.
SELECT rank_no, airline_name, airline_iata, flights, a.bookings::DOUBLE AS bookings, cents / 100 AS revenue,
       sign(cents) * ((2 * abs(cents) + a.bookings) // (2 * a.bookings)) / 100 AS revenue_per_booking,
       sign(minutes) * ((200 * abs(minutes) + flights) // (2 * flights)) / 100 AS avg_duration_minutes,
       sign(seats) * ((20000 * a.bookings + abs(seats)) // nullif(2 * abs(seats), 0)) / 100
           AS estimated_load_factor_pct
FROM ranked_airline a
WHERE rank_no <= 10
