-- Output prefix: trimmed base name without its last extension and one trailing _chm.
SELECT survey_id,
       regexp_replace(
         regexp_replace(
           regexp_replace(regexp_replace(file_name, '^\s+|\s+$', '', 'g'), '^.*[/\\]', ''),
           '\.[^.]*$', ''),
         '_[cC][hH][mM]$', '') AS survey_key
FROM surveys
