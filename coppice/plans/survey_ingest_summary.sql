-- Per-survey ingest counts.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY survey_id, regexp_replace(file_name, '^\s+|\s+$', '', 'g')
                                 ORDER BY received_at DESC, tile_id DESC) AS rk
    FROM scan_tiles
), found AS (
    SELECT tile_id, count(DISTINCT record_no) AS n FROM lidar_points GROUP BY tile_id
), status AS (
    SELECT r.tile_id, r.survey_id, (r.rk = 1 AND NOT r.compressed) AS counted,
           CASE WHEN r.compressed THEN 'compressed' WHEN r.rk > 1 THEN 'superseded'
                WHEN coalesce(f.n, 0) < r.header_records THEN 'truncated' ELSE 'ok' END AS status
    FROM ranked r LEFT JOIN found f ON f.tile_id = r.tile_id
), recs AS (
    SELECT p.tile_id, p.record_no, count(*) AS copies,
           max(CASE WHEN p.return_number BETWEEN 1 AND p.number_of_returns THEN 1 ELSE 0 END) AS valid
    FROM lidar_points p GROUP BY p.tile_id, p.record_no
), per_tile AS (
    SELECT tile_id, sum(copies) AS rows_, count(*) AS records, sum(valid) AS valid_records,
           sum(1 - valid) AS invalid_records
    FROM recs GROUP BY tile_id
)
SELECT s.survey_id, count(*) AS tiles,
       count(*) FILTER (WHERE s.status IN ('ok', 'truncated')) AS tiles_ok,
       CAST(coalesce(sum(CASE WHEN s.counted THEN t.valid_records END), 0) AS BIGINT) AS points_kept,
       CAST(coalesce(sum(CASE WHEN s.counted THEN t.rows_ - t.records END), 0) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(CASE WHEN s.counted THEN t.invalid_records END), 0) AS BIGINT) AS quarantined
FROM status s LEFT JOIN per_tile t ON t.tile_id = s.tile_id
GROUP BY s.survey_id
