-- Admissions with a tested, interpreted culture and at least one lab row.
SELECT DISTINCT a.hadm_id
FROM admissions a
WHERE a.hadm_id IN (SELECT hadm_id FROM microbiologyevents WHERE ab_name IS NOT NULL AND interpretation IS NOT NULL)
  AND a.hadm_id IN (SELECT hadm_id FROM labevents WHERE hadm_id IS NOT NULL)
