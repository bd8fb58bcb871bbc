WITH verdicts AS (
    SELECT subsystem, rule_code, contains(error_code, rule_code)::INT AS fails
    FROM bronze_rows,
        unnest(['MISSING_SATELLITE_ID', 'MISSING_TIMESTAMP', 'OOB_BATTERY_VOLTAGE', 'INVALID_TIMESTAMP'])
            AS rules(rule_code)
),
memberships AS (
    SELECT known.subsystem, rule_code, fails, (known.subsystem IS NOT DISTINCT FROM verdicts.subsystem)::INT AS inside
    FROM (SELECT DISTINCT subsystem FROM bronze_rows) AS known, verdicts
)
SELECT subsystem, rule_code, sum(inside)::BIGINT AS subsystem_rows, sum(inside * fails)::BIGINT AS failures,
    failures / subsystem_rows AS failure_rate, failure_rate / nullif(avg(fails), 0) AS lift,
    nullif(corr(inside, fails), 'NaN') AS phi
FROM memberships
GROUP BY subsystem, rule_code
