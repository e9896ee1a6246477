-- Accepted point table: latest non-compressed delivery of each tile, valid return numbers,
-- one row per (tile_id, record_no).
WITH ranked AS (
    SELECT tile_id, compressed,
           row_number() OVER (PARTITION BY survey_id, regexp_replace(file_name, '^\s+|\s+$', '', 'g')
                              ORDER BY received_at DESC, tile_id DESC) AS rk
    FROM scan_tiles
)
SELECT DISTINCT survey_id, tile_id, record_no, x, y, z, intensity, return_number,
       number_of_returns, classification, gps_time
FROM lidar_points
WHERE tile_id IN (SELECT tile_id FROM ranked WHERE rk = 1 AND NOT compressed)
  AND return_number BETWEEN 1 AND number_of_returns
