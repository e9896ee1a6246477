-- Fixed allometric model (4.674 kg/m3, carbon 0.52, relative error 0.193) on weighed volumes.
WITH b AS (
    SELECT weighing_id, volume_m3, CASE WHEN 4.674 * volume_m3 < 0 THEN 0 ELSE 4.674 * volume_m3 END AS agb_kg
    FROM plant_weighings WHERE volume_m3 IS NOT NULL
)
SELECT weighing_id, volume_m3, agb_kg,
       CASE WHEN agb_kg * (1 - 0.193) < 0 THEN 0 ELSE agb_kg * (1 - 0.193) END AS agb_kg_lo,
       agb_kg * (1 + 0.193) AS agb_kg_up,
       0.52 * agb_kg AS c_kg,
       0.52 * CASE WHEN agb_kg * (1 - 0.193) < 0 THEN 0 ELSE agb_kg * (1 - 0.193) END AS c_kg_lo,
       0.52 * agb_kg * (1 + 0.193) AS c_kg_up
FROM b
