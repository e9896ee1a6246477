-- Complete weighings: no null in any column, repeats kept.
SELECT weighing_id, site, treeID, volume_m3, biomass_kg FROM plant_weighings
WHERE weighing_id IS NOT NULL AND site IS NOT NULL AND treeID IS NOT NULL
  AND volume_m3 IS NOT NULL AND biomass_kg IS NOT NULL AND weighed_at IS NOT NULL
