-- Crown biomass from the raw model's fitted coefficient and relative RMSE.
WITH fit AS (
    SELECT f.beta AS coef, q.rel_rmse AS rel_err
    FROM fit_biomass_coefficient f JOIN calibration_fit_quality q USING (model)
    WHERE f.model = 'raw'
), v AS (
    SELECT z.outline_id, z.volume_m3, fit.rel_err,
           CASE WHEN fit.coef * z.volume_m3 < 0 THEN 0 ELSE fit.coef * z.volume_m3 END AS agb_kg
    FROM zonal_crown_volume z CROSS JOIN fit
)
SELECT outline_id, volume_m3, agb_kg,
       CASE WHEN agb_kg * (1 - rel_err) < 0 THEN 0 ELSE agb_kg * (1 - rel_err) END AS agb_kg_lo,
       agb_kg * (1 + rel_err) AS agb_kg_up
FROM v
