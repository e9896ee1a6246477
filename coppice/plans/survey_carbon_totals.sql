-- Sums of the crown results per survey, with site and flight time.
SELECT t.survey_id, s.site_code, s.flown_at, count(*) AS n_crowns, sum(volume_m3) AS volume_m3,
       sum(agb_kg) AS agb_kg, sum(agb_kg_lo) AS agb_kg_lo, sum(agb_kg_up) AS agb_kg_up,
       sum(c_kg) AS c_kg, sum(c_kg_lo) AS c_kg_lo, sum(c_kg_up) AS c_kg_up
FROM crowns_to_carbon t LEFT JOIN surveys s USING (survey_id)
GROUP BY t.survey_id, s.site_code, s.flown_at
