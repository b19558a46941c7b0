-- Admission matrix rows per resistance label.
WITH tagged AS (
  SELECT DISTINCT l.hadm_id
  FROM labevents l
  JOIN d_labitems d ON l.itemid = d.itemid
  JOIN lab_panel p ON lower(d.label) = p.match_label
  WHERE l.hadm_id IS NOT NULL AND l.valuenum IS NOT NULL
), target AS (
  SELECT hadm_id, max(CASE WHEN interpretation = 'R' THEN 1 ELSE 0 END)::INTEGER AS had_resistance
  FROM microbiologyevents WHERE hadm_id IS NOT NULL GROUP BY hadm_id
)
SELECT t.had_resistance AS label, count(*)::BIGINT AS count
FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
JOIN tagged g ON a.hadm_id = g.hadm_id JOIN target t ON a.hadm_id = t.hadm_id
GROUP BY t.had_resistance
