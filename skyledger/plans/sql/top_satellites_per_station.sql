SELECT ground_station_id,
    row_number() OVER (PARTITION BY ground_station_id ORDER BY count(*) DESC, satellite_id)::INT AS place,
    satellite_id, count(*) AS record_count,
    count(*) / sum(count(*)) OVER (PARTITION BY ground_station_id) AS station_share
FROM readings
GROUP BY ground_station_id, satellite_id
QUALIFY place <= 10
