SELECT count(*) AS total_records, count(DISTINCT satellite_id) AS satellites,
    count(DISTINCT ground_station_id) AS stations
FROM readings
