-- What each admission's patient had been through before it.
WITH a AS (
  SELECT DISTINCT hadm_id, subject_id, admittime FROM admissions
), past AS (
  SELECT a.hadm_id, m.micro_specimen_id, m.ab_name, coalesce(m.interpretation, '') = 'R' AS resistant,
         coalesce(m.charttime, m.chartdate) AS time
  FROM a JOIN microbiologyevents m ON m.subject_id = a.subject_id AND m.hadm_id IS DISTINCT FROM a.hadm_id
   AND coalesce(m.charttime, m.chartdate) < a.admittime
), orders AS (
  SELECT DISTINCT a.hadm_id, a.admittime, r.pharmacy_id, r.hadm_id AS ordered_in, r.starttime, r.stoptime
  FROM a JOIN prescriptions r ON r.subject_id = a.subject_id AND r.hadm_id IS DISTINCT FROM a.hadm_id AND r.starttime < a.admittime
  WHERE lower(trim(r.drug)) IN (SELECT drug_name FROM antibiotic_names)
)
SELECT a.hadm_id, a.subject_id,
       (SELECT count(*) FROM a b WHERE b.subject_id = a.subject_id AND b.hadm_id <> a.hadm_id AND b.admittime < a.admittime) AS prior_admissions,
       (SELECT count(DISTINCT micro_specimen_id) FROM past p WHERE p.hadm_id = a.hadm_id) AS prior_cultures,
       (SELECT count(DISTINCT micro_specimen_id) FROM past p WHERE p.hadm_id = a.hadm_id AND resistant) AS prior_resistant_cultures,
       (SELECT date_sub('day', max(time), a.admittime) FROM past p WHERE p.hadm_id = a.hadm_id AND resistant) AS days_since_resistant,
       coalesce((SELECT list(DISTINCT ab_name ORDER BY ab_name) FROM past p
                 WHERE p.hadm_id = a.hadm_id AND resistant AND ab_name IS NOT NULL), []) AS resisted_antibiotics,
       coalesce((SELECT sum(CASE WHEN stoptime >= starttime THEN date_sub('hour', starttime, least(stoptime, o.admittime)) ELSE 0 END)
                 FROM orders o WHERE o.hadm_id = a.hadm_id), 0)::BIGINT AS prior_abx_hours
FROM a
