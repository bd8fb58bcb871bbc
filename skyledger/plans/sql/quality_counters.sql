SELECT count(*) AS total_alerts, count(DISTINCT subsystem) AS subsystems,
    count(DISTINCT error_code) AS error_codes, count(DISTINCT satellite_id) AS affected_satellites
FROM invalid_rows
