-- Fixed allometric model applied to the zonal volume of every outline.
WITH v AS (
    SELECT z.outline_id, z.survey_id, o.plant_code, z.volume_m3,
           CASE WHEN 4.674 * z.volume_m3 < 0 THEN 0 ELSE 4.674 * z.volume_m3 END AS agb_kg
    FROM zonal_crown_volume z JOIN crown_outlines o USING (outline_id)
)
SELECT outline_id, survey_id, plant_code, volume_m3, agb_kg, 0.52 * agb_kg AS c_kg,
       CASE WHEN agb_kg * (1 - 0.193) < 0 THEN 0 ELSE agb_kg * (1 - 0.193) END AS agb_kg_lo,
       agb_kg * (1 + 0.193) AS agb_kg_up,
       0.52 * CASE WHEN agb_kg * (1 - 0.193) < 0 THEN 0 ELSE agb_kg * (1 - 0.193) END AS c_kg_lo,
       0.52 * agb_kg * (1 + 0.193) AS c_kg_up
FROM v
