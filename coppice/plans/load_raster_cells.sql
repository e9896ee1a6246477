-- Cells with double heights (NaN and the nodata sentinel as NULL) and cell centres.
SELECT c.survey_id, c.r, c.c,
       CASE WHEN lower(CAST(c.v AS VARCHAR)) NOT LIKE '%nan%'   -- isnan() misses some NaN bit patterns
                 AND (g.nodata IS NULL OR CAST(c.v AS DOUBLE) <> g.nodata)
            THEN CAST(c.v AS DOUBLE) END AS v,
       g.x_origin + (c.c + 0.5) * g.pixel_width AS x,
       g.y_origin + (c.r + 0.5) * g.pixel_height AS y,
       (abs(g.pixel_width) + abs(g.pixel_height)) / 2 AS res
FROM raster_cells c JOIN raster_grids g USING (survey_id)
