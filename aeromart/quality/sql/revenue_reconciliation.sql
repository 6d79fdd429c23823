WITH daily AS (
    SELECT departure::DATE AS departure_date, count(price) AS source_bookings,
           coalesce(sum(price), 0)::DECIMAL(18, 2) AS source_revenue, count(price) FILTER (loaded) AS fact_bookings,
           coalesce(sum(price) FILTER (loaded), 0)::DECIMAL(18, 2) AS fact_revenue
    FROM flight
    LEFT JOIN booking USING (flight_id)
    LEFT JOIN (SELECT flight_id, true AS loaded FROM loaded_flight) USING (flight_id)
    GROUP BY ALL
)
SELECT *, fact_revenue AS traffic_revenue, (source_revenue - fact_revenue)::DECIMAL(18, 2) AS revenue_gap,
       source_bookings = fact_bookings AND source_revenue = fact_revenue AS balanced
FROM daily
