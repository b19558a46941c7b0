-- One labelled row per cultured admission, from what was known at its first culture.
WITH times AS (
  SELECT hadm_id, min(coalesce(charttime, chartdate)) AS first_culture_time,
         max(CASE WHEN interpretation = 'R' THEN 1 ELSE 0 END)::INTEGER AS had_resistance
  FROM microbiologyevents WHERE hadm_id IS NOT NULL GROUP BY hadm_id
), labs AS (
  SELECT l.hadm_id, p.feature_name, first(l.valuenum ORDER BY l.charttime, l.valuenum) AS first_value, max(l.valuenum) AS max_value
  FROM labevents l
  JOIN d_labitems d ON l.itemid = d.itemid
  JOIN lab_panel p ON lower(d.label) = p.match_label
  JOIN times t ON l.hadm_id = t.hadm_id
  WHERE l.valuenum IS NOT NULL AND l.storetime <= t.first_culture_time
  GROUP BY l.hadm_id, p.feature_name
), lab_maps AS (
  SELECT t.hadm_id, map_from_entries(list({'k': p.feature_name, 'v': l.first_value})) AS lab_first,
         map_from_entries(list({'k': p.feature_name, 'v': l.max_value})) AS lab_max
  FROM times t CROSS JOIN lab_panel p
  LEFT JOIN labs l ON l.hadm_id = t.hadm_id AND l.feature_name = p.feature_name
  GROUP BY t.hadm_id
), hours AS (
  SELECT hadm_id, abx_column, sum(hours)::BIGINT AS hours FROM (
    SELECT DISTINCT r.pharmacy_id, r.hadm_id, n.abx_column, CASE WHEN r.stoptime >= r.starttime
      THEN date_sub('hour', r.starttime, least(r.stoptime, t.first_culture_time)) ELSE 0 END AS hours
    FROM prescriptions r
    JOIN antibiotic_names n ON lower(trim(r.drug)) = n.drug_name
    JOIN times t ON r.hadm_id = t.hadm_id
    WHERE r.starttime < t.first_culture_time
  ) GROUP BY hadm_id, abx_column
), exposure AS (
  SELECT t.hadm_id, map_from_entries(list({'k': c.abx_column, 'v': coalesce(h.hours, 0)})) AS abx_hours
  FROM times t CROSS JOIN (SELECT DISTINCT abx_column FROM antibiotic_names) c
  LEFT JOIN hours h ON h.hadm_id = t.hadm_id AND h.abx_column = c.abx_column
  GROUP BY t.hadm_id
)
SELECT a.subject_id, a.hadm_id, t.first_culture_time, p.anchor_age AS age, p.gender, a.race, a.insurance, a.admission_type,
       m.lab_first, m.lab_max, e.abx_hours, t.had_resistance
FROM admissions a
JOIN patients p ON a.subject_id = p.subject_id
JOIN times t ON a.hadm_id = t.hadm_id
JOIN lab_maps m ON a.hadm_id = m.hadm_id
JOIN exposure e ON a.hadm_id = e.hadm_id
