-- Admissions left after each inclusion step of the feature matrix.
WITH adm AS (SELECT DISTINCT hadm_id, subject_id FROM admissions),
known AS (SELECT * FROM adm WHERE subject_id IN (SELECT subject_id FROM patients)),
tagged AS (
  SELECT DISTINCT l.hadm_id FROM labevents l
  JOIN d_labitems d ON l.itemid = d.itemid JOIN lab_panel p ON lower(d.label) = p.match_label
  WHERE l.hadm_id IS NOT NULL AND l.valuenum IS NOT NULL
),
with_labs AS (SELECT * FROM known WHERE hadm_id IN (SELECT hadm_id FROM tagged)),
with_micro AS (SELECT * FROM with_labs WHERE hadm_id IN (SELECT hadm_id FROM microbiologyevents))
SELECT 1 AS step, 'all admissions' AS description, (SELECT count(*) FROM adm)::BIGINT AS admissions
UNION ALL SELECT 2, 'known patient', (SELECT count(*) FROM known)
UNION ALL SELECT 3, 'tagged lab event', (SELECT count(*) FROM with_labs)
UNION ALL SELECT 4, 'microbiology row', (SELECT count(*) FROM with_micro)
