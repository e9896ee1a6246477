-- Volume change of each plant between consecutive surveys of its site.
WITH p AS (
    SELECT s.site_code, upper(replace(regexp_replace(o.plant_code, '^\s+|\s+$', '', 'g'), '×', 'x')) AS plant_code,
           z.survey_id, s.flown_at, sum(z.volume_m3) AS volume
    FROM zonal_crown_volume z JOIN crown_outlines o USING (outline_id) JOIN surveys s ON s.survey_id = z.survey_id
    WHERE o.plant_code IS NOT NULL
    GROUP BY ALL
), l AS (
    SELECT *, lag(survey_id) OVER w AS survey_before, lag(flown_at) OVER w AS flown_before,
           lag(volume) OVER w AS volume_before
    FROM p WINDOW w AS (PARTITION BY site_code, plant_code ORDER BY flown_at, survey_id)
)
SELECT site_code, plant_code, survey_before, survey_id AS survey_after, volume_before,
       volume AS volume_after, volume - volume_before AS change_m3,
       (epoch_us(flown_at) - epoch_us(flown_before)) / 1e6 / 86400.0 AS days
FROM l WHERE survey_before IS NOT NULL
