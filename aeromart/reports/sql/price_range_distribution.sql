SELECT band AS price_range_start, band + 24 AS price_range_end, format('{}-{}', band, band + 24) AS price_range_label,
       count(*) AS flights, sum(booking_count)::DOUBLE AS bookings,
       sum(total_revenue)::DECIMAL(18, 2)::DOUBLE AS revenue
FROM (SELECT *, 25 * floor(average_price / 25)::BIGINT AS band FROM fare)
GROUP BY band
