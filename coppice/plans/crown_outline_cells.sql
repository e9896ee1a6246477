-- Brute force: every (outline, grid cell) whose centre is strictly inside the outline by the
-- even-odd rule over all rings (closed implicitly); centres on an edge are outside.
WITH rings AS (
    SELECT outline_id, survey_id, unnest(rings) AS ring FROM crown_outlines
), verts AS (
    SELECT outline_id, survey_id, ring, generate_subscripts(ring, 1) AS j FROM rings WHERE len(ring) >= 2
), edges AS (
    SELECT outline_id, survey_id, ring[j].x AS x1, ring[j].y AS y1,
           ring[CASE WHEN j = len(ring) THEN 1 ELSE j + 1 END].x AS x2,
           ring[CASE WHEN j = len(ring) THEN 1 ELSE j + 1 END].y AS y2
    FROM verts
), boxes AS (
    SELECT outline_id, survey_id, min(least(x1, x2)) AS xmin, max(greatest(x1, x2)) AS xmax,
           min(least(y1, y2)) AS ymin, max(greatest(y1, y2)) AS ymax
    FROM edges GROUP BY outline_id, survey_id
), centres AS (
    SELECT k.survey_id, k.r, k.c, g.x_origin + (k.c + 0.5) * g.pixel_width AS xc,
           g.y_origin + (k.r + 0.5) * g.pixel_height AS yc
    FROM dense_raster k JOIN raster_grids g USING (survey_id)
), cand AS (
    SELECT b.outline_id, b.survey_id, c.r, c.c, c.xc, c.yc
    FROM boxes b JOIN centres c ON c.survey_id = b.survey_id
     AND c.xc BETWEEN b.xmin AND b.xmax AND c.yc BETWEEN b.ymin AND b.ymax
), tested AS (
    SELECT p.outline_id, p.survey_id, p.r, p.c,
           sum(CASE WHEN (e.y1 > p.yc) <> (e.y2 > p.yc)
                     AND p.xc < e.x1 + (p.yc - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings,
           bool_or((e.x2 - e.x1) * (p.yc - e.y1) - (e.y2 - e.y1) * (p.xc - e.x1) = 0
                   AND p.xc BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                   AND p.yc BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
    FROM cand p JOIN edges e ON e.outline_id = p.outline_id
    GROUP BY p.outline_id, p.survey_id, p.r, p.c
)
SELECT outline_id, survey_id, r, c FROM tested WHERE crossings % 2 = 1 AND NOT on_edge
