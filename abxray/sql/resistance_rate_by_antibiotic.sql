-- Per-test resistance balance for each antibiotic tested.
WITH tests AS (
  SELECT DISTINCT m.microevent_id, m.hadm_id, m.ab_name AS antibiotic_tested, m.org_name AS organism,
         CASE WHEN m.interpretation = 'R' THEN 1 ELSE 0 END AS is_resistant
  FROM microbiologyevents m
  WHERE m.ab_name IS NOT NULL AND m.interpretation IS NOT NULL
    AND m.hadm_id IN (SELECT a.hadm_id FROM admissions a JOIN patients p ON a.subject_id = p.subject_id)
    AND m.hadm_id IN (SELECT hadm_id FROM labevents WHERE hadm_id IS NOT NULL)
)
SELECT antibiotic_tested, count(*)::BIGINT AS n_tests, sum(is_resistant)::BIGINT AS n_resistant,
       sum(is_resistant) / count(*) AS resistant_rate
FROM tests GROUP BY antibiotic_tested
