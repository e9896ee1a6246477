-- Separable Gaussian (sigma 0.5 cells, 5 taps), columns first, edge cells replicated, NULL if any tap is NULL.
WITH taps AS (SELECT i, exp(-(i * i) / (2 * 0.5 * 0.5)) AS raw FROM range(-2, 3) AS t(i)),
w AS (SELECT i, raw / (SELECT sum(raw) FROM taps) AS wt FROM taps),
vert AS (
    SELECT d.survey_id, d.r, d.c, d.n_rows, d.n_cols,
           CASE WHEN count(s.v) = count(*) THEN sum(w.wt * s.v) END AS v1
    FROM dense_raster d CROSS JOIN w
    JOIN dense_raster s ON s.survey_id = d.survey_id AND s.c = d.c
                       AND s.r = least(greatest(d.r + w.i, 0), d.n_rows - 1)
    GROUP BY d.survey_id, d.r, d.c, d.n_rows, d.n_cols
)
SELECT d.survey_id, d.r, d.c, CASE WHEN count(s.v1) = count(*) THEN sum(w.wt * s.v1) END AS v_smooth
FROM vert d CROSS JOIN w
JOIN vert s ON s.survey_id = d.survey_id AND s.r = d.r AND s.c = least(greatest(d.c + w.i, 0), d.n_cols - 1)
GROUP BY d.survey_id, d.r, d.c
