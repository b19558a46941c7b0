-- Values far outside each panel feature's usual range, and the admissions that they touch.
WITH events AS (
  SELECT DISTINCT l.labevent_id, l.hadm_id, l.valuenum, p.feature_name
  FROM labevents l
  JOIN d_labitems d ON l.itemid = d.itemid
  JOIN lab_panel p ON lower(d.label) = p.match_label
  WHERE l.hadm_id IS NOT NULL AND l.valuenum IS NOT NULL
), quartiles AS (
  SELECT feature_name, quantile_cont(valuenum, 0.25) AS q1, quantile_cont(valuenum, 0.75) AS q3 FROM events GROUP BY feature_name
), bounds AS (
  SELECT feature_name, q1 - 3 * (q3 - q1) AS lower_bound, q3 + 3 * (q3 - q1) AS upper_bound FROM quartiles
)
SELECT p.feature_name, count(e.labevent_id) AS n_values, b.lower_bound, b.upper_bound,
       count(*) FILTER (WHERE e.valuenum < b.lower_bound - 1e-9) AS n_low,
       count(*) FILTER (WHERE e.valuenum > b.upper_bound + 1e-9) AS n_high,
       count(DISTINCT e.hadm_id) FILTER (WHERE e.valuenum < b.lower_bound - 1e-9 OR e.valuenum > b.upper_bound + 1e-9) AS n_admissions
FROM (SELECT DISTINCT feature_name FROM lab_panel) p
LEFT JOIN bounds b ON p.feature_name = b.feature_name
LEFT JOIN events e ON p.feature_name = e.feature_name
GROUP BY p.feature_name, b.lower_bound, b.upper_bound
