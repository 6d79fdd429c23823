SELECT flight_id, revision_id,
       concat_ws(',', if(r.flightno <> f.flightno, 'flightno', NULL),
                 if(r.from_airport <> f.from_airport, 'from_airport', NULL),
                 if(r.to_airport <> f.to_airport, 'to_airport', NULL),
                 if(r.departure <> f.departure, 'departure', NULL), if(r.arrival <> f.arrival, 'arrival', NULL),
                 if(r.airline_id <> f.airline_id, 'airline_id', NULL),
                 if(r.airplane_id <> f.airplane_id, 'airplane_id', NULL)) AS changed_columns,
       f.departure::DATE AS stored_date, r.departure::DATE AS revised_date,
       date_sub('minute', f.departure, r.departure) AS shift_minutes
FROM loaded_flight f JOIN latest_flight_revision r USING (flight_id)
WHERE changed_columns <> ''
