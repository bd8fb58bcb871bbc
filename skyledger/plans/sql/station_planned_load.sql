WITH opening AS (FROM visibility_windows WHERE set_ts > rise_ts),
loads AS (
    SELECT rising.ground_station_id, rising.rise_ts, count(*) AS open_windows
    FROM opening AS rising JOIN opening AS other USING (ground_station_id)
    WHERE other.rise_ts <= rising.rise_ts AND rising.rise_ts < other.set_ts
    GROUP BY rising.window_id, rising.ground_station_id, rising.rise_ts
)
SELECT ground_station_id, time_bucket(INTERVAL 1 HOUR, rise_ts) AS hour_start, count(*) AS windows_opened,
    max(open_windows) AS peak_open_windows, first(rise_ts ORDER BY open_windows DESC, rise_ts) AS peak_at
FROM loads
GROUP BY ALL
