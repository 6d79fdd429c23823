SELECT row_number() OVER (
           ORDER BY total_flights DESC, airport_label, airport_name, city, country, iata, latitude, longitude
       )::INT AS rank_no, *
FROM map_point
QUALIFY rank_no <= 20
