-- Every grid cell with its height (NULL where missing) and the grid shape.
WITH rows_ AS (SELECT survey_id, n_rows, n_cols, unnest(range(n_rows)) AS r FROM raster_grids),
keys AS (SELECT survey_id, n_rows, n_cols, r, unnest(range(n_cols)) AS c FROM rows_)
SELECT k.survey_id, CAST(k.r AS INTEGER) AS r, CAST(k.c AS INTEGER) AS c, k.n_rows, k.n_cols, l.v
FROM keys k LEFT JOIN load_raster_cells l ON l.survey_id = k.survey_id AND l.r = k.r AND l.c = k.c
