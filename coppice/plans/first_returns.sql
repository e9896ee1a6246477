-- First returns of the accepted points, any class.
SELECT survey_id, tile_id, record_no, x, y, z FROM accepted_points WHERE return_number = 1
