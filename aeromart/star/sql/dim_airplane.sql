SELECT airplane_id AS airplane_key, airplane_id, capacity, type_id, type_identifier, type_description,
       airline_id, airlinename AS airline_name
FROM airplane LEFT JOIN airplane_type USING (type_id) LEFT JOIN airline USING (airline_id)
