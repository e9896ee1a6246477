-- Markers with coordinates, projected to the UTM zone of their survey (or of its site):
-- transverse Mercator by the Krueger series to sixth order in the third flattening n.
WITH k AS (
    SELECT f / (2 - f) AS n, sqrt(f * (2 - f)) AS e FROM (SELECT 1 / 298.257223563 AS f)
), s AS (
    SELECT e, 6378137.0 / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64 + n ^ 6 / 256) AS rect,
           n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16 + 41 * n ^ 4 / 180 - 127 * n ^ 5 / 288 + 7891 * n ^ 6 / 37800 AS a1,
           13 * n ^ 2 / 48 - 3 * n ^ 3 / 5 + 557 * n ^ 4 / 1440 + 281 * n ^ 5 / 630 - 1983433 * n ^ 6 / 1935360 AS a2,
           61 * n ^ 3 / 240 - 103 * n ^ 4 / 140 + 15061 * n ^ 5 / 26880 + 167603 * n ^ 6 / 181440 AS a3,
           49561 * n ^ 4 / 161280 - 179 * n ^ 5 / 168 + 6601661 * n ^ 6 / 7257600 AS a4,
           34729 * n ^ 5 / 80640 - 3418889 * n ^ 6 / 1995840 AS a5,
           212378941 * n ^ 6 / 319334400 AS a6
    FROM k
), crs AS (
    SELECT v.survey_id, coalesce(v.epsg, t.epsg) AS target
    FROM surveys v LEFT JOIN orchard_sites t USING (site_code)
), m AS (
    SELECT p.*, CASE WHEN c.target > 32600 AND c.target <= 32660 THEN c.target - 32600 END AS zone
    FROM plant_markers p LEFT JOIN crs c USING (survey_id)
    WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
), t AS (
    SELECT m.*, radians(longitude - (zone * 6 - 183)) AS lam,
           sinh(atanh(sin(radians(latitude))) - s.e * atanh(s.e * sin(radians(latitude)))) AS tau
    FROM m, s
), xe AS (
    SELECT t.*, atan2(tau, cos(lam)) AS xi, atanh(sin(lam) / sqrt(1 + tau * tau)) AS eta FROM t
)
SELECT survey_id, marker_seq,
       500000 + 0.9996 * rect * (eta + a1 * cos(2 * xi) * sinh(2 * eta) + a2 * cos(4 * xi) * sinh(4 * eta)
                                 + a3 * cos(6 * xi) * sinh(6 * eta) + a4 * cos(8 * xi) * sinh(8 * eta)
                                 + a5 * cos(10 * xi) * sinh(10 * eta) + a6 * cos(12 * xi) * sinh(12 * eta)) AS x,
       0.9996 * rect * (xi + a1 * sin(2 * xi) * cosh(2 * eta) + a2 * sin(4 * xi) * cosh(4 * eta)
                        + a3 * sin(6 * xi) * cosh(6 * eta) + a4 * sin(8 * xi) * cosh(8 * eta)
                        + a5 * sin(10 * xi) * cosh(10 * eta) + a6 * sin(12 * xi) * cosh(12 * eta)) AS y,
       planting_row, plant, cross_name, plant_code
FROM xe, s
