WITH daily AS (
    SELECT day, count(flight_id) AS flights, coalesce(sum(bookings), 0)::BIGINT AS bookings,
           coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue
    FROM departure_day LEFT JOIN flight_sales ON departure_date = day
    GROUP BY day
)
SELECT day AS departure_date, flights, bookings, revenue,
       (SELECT sum(revenue) FROM daily WHERE day BETWEEN today.day - 6 AND today.day)::DECIMAL(18, 2) AS revenue_7d,
       (SELECT sum(revenue) FROM daily WHERE day BETWEEN date_trunc('month', today.day) AND today.day)
           ::DECIMAL(18, 2) AS revenue_month_to_date,
       (revenue - (SELECT revenue FROM daily WHERE day = today.day - 7))::DECIMAL(18, 2) AS change_vs_week_before
FROM daily today
