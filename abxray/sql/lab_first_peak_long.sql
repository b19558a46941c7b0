-- Earliest time, lowest value at that time and peak value per admission and panel lab.
WITH tagged AS (
  SELECT l.hadm_id, l.charttime, l.valuenum, p.feature_name
  FROM labevents l
  JOIN d_labitems d ON l.itemid = d.itemid
  JOIN lab_panel p ON lower(d.label) = p.match_label
  WHERE l.hadm_id IS NOT NULL AND l.valuenum IS NOT NULL
)
SELECT hadm_id, feature_name, min(charttime) AS first_time,
       first(valuenum ORDER BY charttime, valuenum) AS first_value, max(valuenum) AS max_value
FROM tagged GROUP BY hadm_id, feature_name
