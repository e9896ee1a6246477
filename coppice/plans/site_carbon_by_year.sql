-- Carbon per site and UTC calendar year of flight.
SELECT site_code, CAST(year(flown_at) AS INTEGER) AS year, count(*) AS n_surveys,
       CAST(sum(n_crowns) AS BIGINT) AS n_crowns, sum(c_kg) AS c_kg, sum(c_kg_lo) AS c_kg_lo, sum(c_kg_up) AS c_kg_up
FROM survey_carbon_totals GROUP BY ALL
