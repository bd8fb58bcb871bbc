SELECT count(*) FILTER (health_status = 'CRITICAL') AS critical_readings,
    count(*) FILTER (health_status = 'WARNING') AS warning_readings,
    count(*) FILTER (health_status = 'NOMINAL') AS nominal_readings
FROM monitor
