-- Share of valid cells carrying canopy, per raster survey.
SELECT g.survey_id, count(l.v) AS valid_cells, count(*) FILTER (WHERE l.v > 0.1) AS canopy_cells,
       CASE WHEN count(l.v) > 0 THEN count(*) FILTER (WHERE l.v > 0.1) / count(l.v) END AS cover,
       count(*) FILTER (WHERE l.v > 0.1) * abs(any_value(g.pixel_width) * any_value(g.pixel_height)) AS canopy_area_m2
FROM raster_grids g LEFT JOIN load_raster_cells l USING (survey_id)
GROUP BY g.survey_id
