-- Grid of every point survey from its accepted points: spacing sqrt(area / n), origin and size.
WITH b AS (
    SELECT survey_id, count(*) AS n_points, min(x) AS xmin, max(x) AS xmax, min(y) AS ymin, max(y) AS ymax
    FROM accepted_points GROUP BY survey_id
), s AS (
    SELECT *, CASE WHEN (xmax - xmin) * (ymax - ymin) = 0 OR n_points < 2 THEN 0.025
                   ELSE sqrt((xmax - xmin) * (ymax - ymin) / n_points) END AS res
    FROM b
), n AS (
    SELECT *, CAST(floor((xmax - xmin) / res) + 1 AS INTEGER) AS n_cols,
              CAST(floor((ymax - ymin) / res) + 1 AS INTEGER) AS n_rows
    FROM s
)
SELECT survey_id, n_points, res, xmin AS x0, ymin + n_rows * res AS y0, n_rows, n_cols FROM n
