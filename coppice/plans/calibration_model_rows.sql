-- One row per model and complete weighing, with the model's x and y.
SELECT m.model, w.weighing_id, w.site, w.treeID, w.volume_m3 AS x,
       CASE WHEN m.model = 'log' THEN ln(1 + w.biomass_kg) ELSE w.biomass_kg END AS y
FROM load_weighings w CROSS JOIN (VALUES ('raw'), ('log'), ('pooled')) AS m(model)
