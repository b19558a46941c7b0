-- First and peak value maps per admission, one entry for every panel feature.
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
