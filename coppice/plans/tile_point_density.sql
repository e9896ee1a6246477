-- First-return density over each counted tile's bounding box.
SELECT tile_id, survey_id, count(*) AS n_points,
       count(*) FILTER (WHERE return_number = 1) AS first_returns,
       (max(x) - min(x)) * (max(y) - min(y)) AS area_m2,
       CASE WHEN (max(x) - min(x)) * (max(y) - min(y)) <> 0
            THEN count(*) FILTER (WHERE return_number = 1) / ((max(x) - min(x)) * (max(y) - min(y))) END AS density
FROM accepted_points GROUP BY tile_id, survey_id
