WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY gap_start, satellite_id) AS node
    FROM dropouts LEFT JOIN satellites USING (satellite_id)
    WHERE gap_seconds <= 86400
),
links AS (
    SELECT one.node, other.node AS neighbour
    FROM nodes AS one JOIN nodes AS other USING (orbit_plane)
    WHERE abs(one.plane_slot::BIGINT - other.plane_slot) = 1
        AND one.gap_start < other.gap_end AND other.gap_start < one.gap_end
),
reached(node, origin) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (node)
)
SELECT satellite_id, gap_start, gap_end, min(gap_start) OVER incident AS incident_start,
    arg_min(satellite_id, node) OVER incident AS first_satellite, max(gap_end) OVER incident AS incident_end,
    count(*) OVER incident AS incident_dropouts
FROM nodes JOIN (SELECT node, min(origin) AS root FROM reached GROUP BY node) USING (node)
WINDOW incident AS (PARTITION BY root)
