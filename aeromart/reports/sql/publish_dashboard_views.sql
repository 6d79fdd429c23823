WITH view_row AS (
    (SELECT 'top20_airport_map_traffic' AS name, total_revenue AS amount FROM map_point
     ORDER BY total_flights DESC, airport_label, airport_name, city, country, iata, latitude, longitude LIMIT 20)
    UNION ALL
    (SELECT 'top20_revenue_airports_map', total_revenue FROM map_point WHERE total_revenue > 0 ORDER BY 2 DESC LIMIT 20)
    UNION ALL
    (SELECT 'top_countries_by_revenue', sum(revenue) FROM movement JOIN airport_country USING (airport_id)
     GROUP BY country ORDER BY 2 DESC LIMIT 10)
    UNION ALL SELECT 'top_airlines_by_revenue', cents * 0.01 FROM ranked_airline WHERE rank_no <= 10
    UNION ALL SELECT 'monthly_revenue_trend', sum(price) FROM ticket GROUP BY date_trunc('month', departure)
    UNION ALL SELECT 'price_range_distribution', sum(total_revenue) FROM fare GROUP BY floor(average_price / 25)
),
business_view AS (
    SELECT unnest(['top20_airport_map_traffic', 'top20_revenue_airports_map', 'top_countries_by_revenue',
                   'top_airlines_by_revenue', 'monthly_revenue_trend', 'price_range_distribution']) AS name
)
SELECT 'vw_' || name AS view_name, count(amount) AS row_count, sum(amount)::DECIMAL(18, 2)::DOUBLE AS revenue
FROM business_view LEFT JOIN view_row USING (name)
GROUP BY name
UNION ALL
SELECT unnest(['vw_etl_current_status', 'vw_etl_run_history']), 1, NULL
