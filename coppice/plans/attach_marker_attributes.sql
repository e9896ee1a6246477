-- Marker attributes of each outline's plant (normalised code, smallest marker_seq).
WITH m AS (
    SELECT survey_id, upper(replace(regexp_replace(plant_code, '^\s+|\s+$', '', 'g'), '×', 'x')) AS code,
           marker_seq, planting_row, plant, cross_name,
           row_number() OVER (PARTITION BY survey_id, upper(replace(regexp_replace(plant_code, '^\s+|\s+$', '', 'g'), '×', 'x'))
                              ORDER BY marker_seq) AS rk
    FROM plant_markers
)
SELECT o.outline_id, o.survey_id, m.marker_seq, m.planting_row, m.plant, m.cross_name
FROM crown_outlines o
LEFT JOIN m ON m.rk = 1 AND m.survey_id = o.survey_id
 AND m.code = upper(replace(regexp_replace(o.plant_code, '^\s+|\s+$', '', 'g'), '×', 'x'))
