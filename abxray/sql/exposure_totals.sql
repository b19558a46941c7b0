-- Distinct antibiotics prescribed and total antibiotic hours per admission.
WITH rx AS (
  SELECT DISTINCT r.pharmacy_id, r.hadm_id, n.abx_column,
         CASE WHEN r.starttime IS NULL OR r.stoptime IS NULL OR r.stoptime < r.starttime THEN 0
              ELSE date_sub('hour', r.starttime, r.stoptime) END::BIGINT AS hours
  FROM prescriptions r JOIN antibiotic_names n ON lower(trim(r.drug)) = n.drug_name
  WHERE r.hadm_id IS NOT NULL
), per_drug AS (
  SELECT hadm_id, abx_column, sum(hours)::BIGINT AS hours FROM rx GROUP BY hadm_id, abx_column
)
SELECT a.hadm_id, count(d.abx_column)::INTEGER AS abx_unique_drugs_count,
       coalesce(sum(d.hours), 0)::BIGINT AS abx_total_exposure_hours
FROM (SELECT DISTINCT hadm_id FROM admissions) a LEFT JOIN per_drug d ON a.hadm_id = d.hadm_id
GROUP BY a.hadm_id
