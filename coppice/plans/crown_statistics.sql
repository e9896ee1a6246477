-- Covered cells, area (cells times mean resolution squared) and height statistics per outline.
SELECT o.outline_id, o.survey_id, count(x.r) AS n_cells,
       coalesce(count(x.r) * any_value(((abs(g.pixel_width) + abs(g.pixel_height)) / 2) ^ 2), 0.0) AS area_m2,
       max(l.v) AS max_h, avg(l.v) AS mean_h
FROM crown_outlines o
LEFT JOIN crown_outline_cells x ON x.outline_id = o.outline_id
LEFT JOIN load_raster_cells l ON l.survey_id = x.survey_id AND l.r = x.r AND l.c = x.c
LEFT JOIN raster_grids g ON g.survey_id = o.survey_id
GROUP BY o.outline_id, o.survey_id
