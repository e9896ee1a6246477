-- Cells strictly above 0.1 m.
SELECT survey_id, r, c, v FROM load_raster_cells WHERE v > 0.1
