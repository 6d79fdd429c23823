SELECT booking_id, flight_id, price,
       if(flight_id IN (SELECT flight_id FROM flight), 'rejected_flight', 'unknown_flight') AS reason
FROM booking ANTI JOIN loaded_flight USING (flight_id)
