-- Ground returns (class 2) of the accepted points.
SELECT survey_id, tile_id, record_no, x, y, z FROM accepted_points WHERE classification = 2
