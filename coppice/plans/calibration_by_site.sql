-- Raw coefficient, R^2 and RMSE per site.
WITH rows_ AS (SELECT site, volume_m3 AS x, biomass_kg AS y FROM load_weighings),
fit AS (
    SELECT site, count(*) AS n, CASE WHEN sum(x * x) <> 0 THEN sum(x * y) / sum(x * x) END AS beta,
           avg(y) AS mean_y
    FROM rows_ GROUP BY site
), q AS (
    SELECT r.site, sum((r.y - f.beta * r.x) ^ 2) AS sse, sum((r.y - f.mean_y) ^ 2) AS sst
    FROM rows_ r JOIN fit f USING (site) GROUP BY r.site
)
SELECT f.site, f.n, f.beta, CASE WHEN q.sst <> 0 THEN 1 - q.sse / q.sst END AS r2, sqrt(q.sse / f.n) AS rmse
FROM fit f JOIN q USING (site)
