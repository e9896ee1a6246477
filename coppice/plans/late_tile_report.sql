-- Deliveries received more than 14 days after the flight.
SELECT t.tile_id, t.survey_id, t.file_name,
       (epoch_us(t.received_at) - epoch_us(s.flown_at)) / 1e6 / 86400.0 AS days_late
FROM scan_tiles t JOIN surveys s ON s.survey_id = t.survey_id
WHERE epoch_us(t.received_at) - epoch_us(s.flown_at) > CAST(14 AS BIGINT) * 86400 * 1000000
