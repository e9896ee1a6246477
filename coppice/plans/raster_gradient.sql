-- Gradient magnitude (central differences per cell, one-sided at edges), NULL or non-finite as 0.
WITH s AS (
    SELECT g.survey_id, g.r, g.c, g.v_smooth AS v, d.n_rows, d.n_cols
    FROM gaussian_smooth_raster g JOIN dense_raster d USING (survey_id, r, c)
), dd AS (
    SELECT s.survey_id, s.r, s.c,
           CASE WHEN s.n_rows = 1 THEN 0.0
                WHEN s.r = 0 THEN dn.v - s.v
                WHEN s.r = s.n_rows - 1 THEN s.v - up.v
                ELSE (dn.v - up.v) / 2 END AS dr,
           CASE WHEN s.n_cols = 1 THEN 0.0
                WHEN s.c = 0 THEN rt.v - s.v
                WHEN s.c = s.n_cols - 1 THEN s.v - lf.v
                ELSE (rt.v - lf.v) / 2 END AS dc
    FROM s
    LEFT JOIN s up ON up.survey_id = s.survey_id AND up.c = s.c AND up.r = s.r - 1
    LEFT JOIN s dn ON dn.survey_id = s.survey_id AND dn.c = s.c AND dn.r = s.r + 1
    LEFT JOIN s lf ON lf.survey_id = s.survey_id AND lf.r = s.r AND lf.c = s.c - 1
    LEFT JOIN s rt ON rt.survey_id = s.survey_id AND rt.r = s.r AND rt.c = s.c + 1
)
SELECT survey_id, r, c,
       CASE WHEN sqrt(dr * dr + dc * dc) IS NULL OR NOT isfinite(sqrt(dr * dr + dc * dc)) THEN 0.0
            ELSE sqrt(dr * dr + dc * dc) END AS grad
FROM dd
