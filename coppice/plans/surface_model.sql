-- Brute-force inverse-distance-squared value of every cell within 10 cells of some of the
-- first returns; points exactly at a centre decide the cell alone (averaged).
WITH p AS (
    SELECT q.survey_id, q.x, q.y, q.z, g.res, g.x0, g.y0, g.n_rows, g.n_cols,
           CAST(floor((q.x - g.x0) / g.res) AS BIGINT) AS pc, CAST(floor((g.y0 - q.y) / g.res) AS BIGINT) AS pr
    FROM first_returns q JOIN survey_grid g USING (survey_id)
), o AS (
    SELECT a.i AS dr, b.i AS dc FROM range(-10, 11) a(i), range(-10, 11) b(i)
), cand AS (
    SELECT p.survey_id, p.pr + o.dr AS r, p.pc + o.dc AS c, p.z,
           (p.x - (p.x0 + (p.pc + o.dc + 0.5) * p.res)) ^ 2 + (p.y - (p.y0 - (p.pr + o.dr + 0.5) * p.res)) ^ 2 AS d2,
           (10 * p.res) ^ 2 AS r2, p.n_rows, p.n_cols
    FROM p, o
)
SELECT survey_id, CAST(r AS INTEGER) AS r, CAST(c AS INTEGER) AS c,
       CASE WHEN count(*) FILTER (WHERE d2 = 0) > 0 THEN avg(z) FILTER (WHERE d2 = 0)
            ELSE sum(z / d2) / sum(1 / d2) END AS v
FROM cand
WHERE d2 <= r2 AND r >= 0 AND r < n_rows AND c >= 0 AND c < n_cols
GROUP BY survey_id, r, c
