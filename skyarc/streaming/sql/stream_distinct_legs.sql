SELECT DISTINCT flight_id, takeoff_location, takeoff_time, landing_location, landing_time FROM @accepted_legs
