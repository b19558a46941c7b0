-- One labelled row per admission: demographics, lab maps and the culture target.
WITH demographics AS (
SELECT a.subject_id, a.hadm_id, p.anchor_age AS age, p.gender, a.race, a.insurance, a.admission_type,
       date_sub('hour', a.admittime, a.dischtime)::BIGINT AS los_hours, a.hospital_expire_flag
FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
), labs AS (
WITH tagged AS (
  SELECT l.hadm_id, l.charttime, l.valuenum, p.feature_name
  FROM labevents l
  JOIN d_labitems d ON l.itemid = d.itemid
  JOIN lab_panel p ON lower(d.label) = p.match_label
  WHERE l.hadm_id IS NOT NULL AND l.valuenum IS NOT NULL
), long AS (
  SELECT hadm_id, feature_name, first(valuenum ORDER BY charttime, valuenum) AS first_value,
         max(valuenum) AS max_value
  FROM tagged GROUP BY hadm_id, feature_name
), grid AS (
  SELECT h.hadm_id, p.feature_name, p.position FROM (SELECT DISTINCT hadm_id FROM long) h CROSS JOIN lab_panel p
)
SELECT g.hadm_id,
       map_from_entries(list({'k': g.feature_name, 'v': l.first_value} ORDER BY g.position)) AS lab_first,
       map_from_entries(list({'k': g.feature_name, 'v': l.max_value} ORDER BY g.position)) AS lab_max
FROM grid g LEFT JOIN long l ON g.hadm_id = l.hadm_id AND g.feature_name = l.feature_name
GROUP BY g.hadm_id
), target AS (
SELECT hadm_id,
       max(CASE WHEN interpretation = 'R' THEN 1 ELSE 0 END)::INTEGER AS had_resistance,
       CASE WHEN count(org_name) > 0 THEN array_to_string(list_sort(list(DISTINCT org_name) FILTER (WHERE org_name IS NOT NULL)), ', ') END AS organisms_cultured,
       CASE WHEN count(spec_type_desc) > 0 THEN array_to_string(list_sort(list(DISTINCT spec_type_desc) FILTER (WHERE spec_type_desc IS NOT NULL)), ', ') END AS specimen_types
FROM microbiologyevents WHERE hadm_id IS NOT NULL GROUP BY hadm_id
)
SELECT d.subject_id, d.hadm_id, d.age, d.gender, d.race, d.insurance, d.admission_type, d.los_hours,
       d.hospital_expire_flag, l.lab_first, l.lab_max, t.organisms_cultured, t.specimen_types, t.had_resistance
FROM demographics d JOIN labs l ON d.hadm_id = l.hadm_id JOIN target t ON d.hadm_id = t.hadm_id
