SELECT * FROM live_stored_trips
