-- R^2 (centred), RMSE and relative RMSE per model.
WITH s AS (
    SELECT model, count(*) AS n, sum(residual * residual) AS sse, avg(y) AS mean_y,
           sum((y - (SELECT avg(y) FROM calibration_residuals c2 WHERE c2.model = c.model)) ^ 2) AS sst
    FROM calibration_residuals c GROUP BY model
)
SELECT model, n, CASE WHEN sst <> 0 THEN 1 - sse / sst END AS r2, sqrt(sse / n) AS rmse,
       CASE WHEN mean_y <> 0 THEN sqrt(sse / n) / mean_y END AS rel_rmse
FROM s
