SELECT satellite_id,
    count(*) FILTER (ground_station_id = 'GS-ARVENNOC') AS gs_arvennoc,
    count(*) FILTER (ground_station_id = 'GS-BRISKMOOR') AS gs_briskmoor,
    count(*) FILTER (ground_station_id = 'GS-CALDRYTH') AS gs_caldryth,
    count(*) FILTER (ground_station_id = 'GS-DOVRAKKE') AS gs_dovrakke,
    count(*) FILTER (ground_station_id = 'GS-ELMIRRAT') AS gs_elmirrat,
    count(*) FILTER (ground_station_id = 'GS-FENNVOLD') AS gs_fennvold,
    count(*) FILTER (ground_station_id = 'GS-GORVANTH') AS gs_gorvanth,
    count(*) FILTER (ground_station_id = 'GS-HYSKERRA') AS gs_hyskerra,
    count(*) - gs_arvennoc - gs_briskmoor - gs_caldryth - gs_dovrakke
        - gs_elmirrat - gs_fennvold - gs_gorvanth - gs_hyskerra AS other_stations,
    count(*) AS total
FROM readings
GROUP BY satellite_id
