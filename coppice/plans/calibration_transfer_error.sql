-- Each site tested on the coefficient fitted to all other sites.
WITH fit AS (
    SELECT s.site, CASE WHEN sum(w.volume_m3 ^ 2) <> 0 THEN sum(w.volume_m3 * w.biomass_kg) / sum(w.volume_m3 ^ 2) END AS beta
    FROM (SELECT DISTINCT site FROM load_weighings) s LEFT JOIN load_weighings w ON w.site <> s.site
    GROUP BY s.site
)
SELECT f.site, count(*) AS n, f.beta, sqrt(avg((w.biomass_kg - f.beta * w.volume_m3) ^ 2)) AS rmse,
       sqrt(avg((w.biomass_kg - f.beta * w.volume_m3) ^ 2)) / nullif(avg(w.biomass_kg), 0) AS rel_rmse,
       avg(w.biomass_kg - f.beta * w.volume_m3) AS bias_kg
FROM fit f JOIN load_weighings w USING (site) GROUP BY f.site, f.beta
