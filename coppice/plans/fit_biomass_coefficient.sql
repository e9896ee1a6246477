-- Coefficient through the origin per model.
SELECT model, CASE WHEN sum(x * x) <> 0 THEN sum(x * y) / sum(x * x) END AS beta, count(*) AS n
FROM calibration_model_rows GROUP BY model
