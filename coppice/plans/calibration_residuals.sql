-- Fitted value and residual of every complete weighing under each model.
SELECT r.model, r.weighing_id, r.site, r.treeID, r.y, f.beta * r.x AS fitted, r.y - f.beta * r.x AS residual
FROM calibration_model_rows r JOIN fit_biomass_coefficient f USING (model)
