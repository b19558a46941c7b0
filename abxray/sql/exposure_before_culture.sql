-- Antibiotic hours of each cultured admission up to its first culture.
WITH times AS (
  SELECT hadm_id, min(coalesce(charttime, chartdate)) AS first_culture_time
  FROM microbiologyevents WHERE hadm_id IN (SELECT hadm_id FROM admissions) GROUP BY hadm_id
), orders AS (
  SELECT DISTINCT r.pharmacy_id, r.hadm_id, n.abx_column, t.first_culture_time, r.starttime, r.stoptime
  FROM prescriptions r
  JOIN antibiotic_names n ON lower(trim(r.drug)) = n.drug_name
  JOIN times t ON r.hadm_id = t.hadm_id
  WHERE r.starttime < t.first_culture_time
), given AS (
  SELECT hadm_id, abx_column, sum(CASE WHEN stoptime >= starttime
    THEN date_sub('hour', starttime, least(stoptime, first_culture_time)) ELSE 0 END)::BIGINT AS hours
  FROM orders GROUP BY hadm_id, abx_column
), grid AS (
  SELECT t.*, c.abx_column, g.hours FROM times t
  CROSS JOIN (SELECT DISTINCT abx_column FROM antibiotic_names) c
  LEFT JOIN given g ON g.hadm_id = t.hadm_id AND g.abx_column = c.abx_column
)
SELECT hadm_id, first_culture_time,
       map_from_entries(list({'k': abx_column, 'v': coalesce(hours, 0)})) AS abx_hours,
       count(hours)::INTEGER AS abx_unique_drugs_count, coalesce(sum(hours), 0)::BIGINT AS abx_total_exposure_hours
FROM grid GROUP BY hadm_id, first_culture_time
