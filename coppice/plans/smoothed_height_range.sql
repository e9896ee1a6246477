-- Range of the smoothed heights per raster survey.
SELECT survey_id, max(v_smooth) - min(v_smooth) AS height_range FROM gaussian_smooth_raster GROUP BY survey_id
