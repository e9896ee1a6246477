-- One status per delivery: compressed, superseded, truncated or ok.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY survey_id, regexp_replace(file_name, '^\s+|\s+$', '', 'g')
                                 ORDER BY received_at DESC, tile_id DESC) AS rk
    FROM scan_tiles
), found AS (
    SELECT tile_id, count(DISTINCT record_no) AS n FROM lidar_points GROUP BY tile_id
)
SELECT r.tile_id, r.survey_id,
       CASE WHEN r.compressed THEN 'compressed'
            WHEN r.rk > 1 THEN 'superseded'
            WHEN coalesce(f.n, 0) < r.header_records THEN 'truncated'
            ELSE 'ok' END AS status,
       CAST(coalesce(f.n, 0) AS BIGINT) AS records_found, r.header_records
FROM ranked r LEFT JOIN found f ON f.tile_id = r.tile_id
