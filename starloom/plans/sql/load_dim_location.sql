{{staged_load}} SELECT * FROM all_locations
