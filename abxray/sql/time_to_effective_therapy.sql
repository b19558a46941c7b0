-- Hours from each isolate's culture to a drug that works, and hours on drugs that it resists.
WITH names AS (
  SELECT drug_name, abx_column FROM antibiotic_names
  UNION SELECT * FROM (VALUES ('piperacillin/tazo', 'abx_pip_tazo_hours'), ('ampicillin/sulbactam', 'abx_amp_sulbactam_hours'),
    ('ciprofloxacin', 'abx_ciprofloxacin_hours'), ('imipenem', 'abx_imipenem_hours'), ('trimethoprim/sulfa', 'abx_tmp_smx_hours'))
), tests AS (
  SELECT hadm_id, micro_specimen_id, org_name AS organism, isolate_num, ab_name, interpretation,
         min(coalesce(charttime, chartdate)) OVER (PARTITION BY hadm_id, micro_specimen_id, org_name, isolate_num) AS culture_time
  FROM microbiologyevents
  WHERE hadm_id IS NOT NULL AND org_name IS NOT NULL AND ab_name IS NOT NULL AND interpretation IN ('R', 'S', 'I')
), judged AS (
  SELECT hadm_id, micro_specimen_id, organism, isolate_num, culture_time, abx_column,
         bool_or(interpretation = 'R') AS resisted, bool_and(interpretation = 'S') AS effective
  FROM tests LEFT JOIN names ON drug_name = lower(trim(ab_name)) GROUP BY ALL
), orders AS (
  SELECT DISTINCT r.pharmacy_id, r.hadm_id, n.abx_column, r.starttime, r.stoptime
  FROM prescriptions r JOIN antibiotic_names n ON lower(trim(r.drug)) = n.drug_name WHERE r.stoptime > r.starttime
)
SELECT j.hadm_id, j.micro_specimen_id, j.organism, j.isolate_num, j.culture_time,
       min(date_sub('hour', culture_time, greatest(starttime, culture_time))) FILTER (WHERE effective AND starttime IS NOT NULL) AS hours_to_effective,
       coalesce(sum(date_sub('hour', greatest(starttime, culture_time), stoptime)) FILTER (WHERE resisted), 0)::BIGINT AS resisted_hours
FROM judged j LEFT JOIN orders o ON o.hadm_id = j.hadm_id AND o.abx_column = j.abx_column AND o.stoptime > j.culture_time
GROUP BY ALL
