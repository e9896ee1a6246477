-- Sum of known heights times cell area under each outline; 0 when no valid cell is covered.
SELECT o.outline_id, o.survey_id,
       coalesce(sum(l.v) * any_value(abs(g.pixel_width * g.pixel_height)), 0.0) AS volume_m3
FROM crown_outlines o
LEFT JOIN crown_outline_cells x ON x.outline_id = o.outline_id
LEFT JOIN load_raster_cells l ON l.survey_id = x.survey_id AND l.r = x.r AND l.c = x.c AND l.v IS NOT NULL
LEFT JOIN raster_grids g ON g.survey_id = o.survey_id
GROUP BY o.outline_id, o.survey_id
