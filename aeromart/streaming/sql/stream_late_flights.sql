SELECT flight_id, departure::DATE AS business_date, business_date + INTERVAL 27 HOUR AS closed_at, received_at,
       date_sub('minute', closed_at, received_at) AS minutes_late
FROM flight
WHERE received_at >= closed_at
