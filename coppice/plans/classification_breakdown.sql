-- Accepted point counts per survey, class code and return position.
SELECT survey_id, classification, return_number = 1 AS is_first,
       return_number = number_of_returns AS is_last, count(*) AS n_points
FROM accepted_points GROUP BY ALL
