SELECT row_number() OVER (
           ORDER BY total_revenue DESC, airport_label, airport_name, city, country, iata, latitude, longitude
       )::INT AS rank_no, *
FROM map_point
WHERE total_revenue > 0
QUALIFY rank_no <= 20
