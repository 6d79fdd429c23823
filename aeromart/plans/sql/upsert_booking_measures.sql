WITH recomputed AS (
    SELECT flight_id, count(*) AS booking_count, count(seat) AS booked_seat_count,
           sum(price)::DECIMAL(18, 2) AS total_revenue,
           (sign(sum(price)) * (((abs(sum(price)) * 200)::BIGINT + count(*)) // (2 * count(*))) * 0.01)
               ::DECIMAL(10, 2) AS average_price,
           min(price) AS min_price, max(price) AS max_price
    FROM corrected_booking SEMI JOIN loaded_flight USING (flight_id)
    GROUP BY flight_id
)
SELECT recomputed.*,
       CASE WHEN fare.flight_id IS NULL THEN 'inserted' WHEN recomputed = fare THEN 'unchanged' ELSE 'updated' END
           AS outcome
FROM recomputed LEFT JOIN fare ON recomputed.flight_id = fare.flight_id
UNION ALL
SELECT *, 'stale' FROM fare ANTI JOIN recomputed USING (flight_id)
