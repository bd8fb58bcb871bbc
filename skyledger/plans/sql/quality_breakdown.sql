SELECT subsystem, error_code, count(*) AS alert_count,
    sum(count(*)) OVER (PARTITION BY subsystem)::BIGINT AS subsystem_alerts,
    alert_count / subsystem_alerts AS share,
    rank() OVER (PARTITION BY subsystem ORDER BY count(*) DESC)::INT AS code_rank
FROM invalid_rows
GROUP BY subsystem, error_code
