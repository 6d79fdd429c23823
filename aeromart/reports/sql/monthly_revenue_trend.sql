WITH monthly AS (
    SELECT min(departure_date) AS first_day, count(*) AS flights, sum(bookings)::BIGINT AS tickets,
           (sum(revenue) * 100)::BIGINT AS cents, sum(duration_minutes)::BIGINT AS minutes
    FROM flight_sales
    WHERE bookings > 0
    GROUP BY date_trunc('month', departure_date)
)
SELECT year(first_day)::INT AS year, month(first_day)::INT AS month, strftime(first_day, '%B') AS month_name,
       first_day AS month_start_date, flights, tickets::DOUBLE AS bookings, cents / 100 AS revenue,
       sign(cents) * ((2 * abs(cents) + tickets) // (2 * tickets)) / 100 AS revenue_per_booking,
       sign(minutes) * ((200 * abs(minutes) + flights) // (2 * flights)) / 100 AS avg_duration_minutes
FROM monthly
