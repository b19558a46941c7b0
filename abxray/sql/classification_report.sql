-- Per-class precision, recall, F1 and support with accuracy and averages.
WITH m AS (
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
), n AS (
  SELECT least(count(*) FILTER (WHERE had_resistance = 1), count(*) FILTER (WHERE had_resistance = 0)) AS n FROM m
), drawn AS (
  SELECT hadm_id, had_resistance, lab_max,
         row_number() OVER (PARTITION BY had_resistance
                            ORDER BY ('0x' || substr(md5('42:balanced_sample:' || had_resistance || ':' || hadm_id), 1, 13))::BIGINT, hadm_id) AS r
  FROM m
), b AS (
  SELECT hadm_id, had_resistance, lab_max FROM drawn, n WHERE r <= n.n
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY ('0x' || substr(md5('42:train_test_split:' || hadm_id), 1, 13))::BIGINT, hadm_id) AS r,
         count(*) OVER () AS total
  FROM b
), p AS (
  SELECT hadm_id, had_resistance, lab_max, CASE WHEN r <= ceil(0.3 * total) THEN 'test' ELSE 'train' END AS split
  FROM ranked
)
, med AS (
  SELECT median(lab_max['lactate']::DOUBLE) AS v FROM b
), s AS (
  SELECT hadm_id, had_resistance,
         least(1.0, greatest(0.0, coalesce(lab_max['lactate']::DOUBLE, med.v) / 10))::DOUBLE AS probability
  FROM p, med WHERE split = 'test'
), sp AS (
  SELECT hadm_id, had_resistance, probability, CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS prediction FROM s
)
, k AS (
  SELECT count(*) FILTER (WHERE had_resistance = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE had_resistance <> 1 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE had_resistance = 1 AND prediction <> 1) AS fn,
         count(*) FILTER (WHERE had_resistance <> 1 AND prediction <> 1) AS tn, count(*) AS n FROM sp
), c AS (
  SELECT 1 AS cls, tp AS t, fp AS f_pos, fn AS f_neg, tp + fn AS support, n FROM k
  UNION ALL SELECT 0, tn, fn, fp, tn + fp, n FROM k
), m1 AS (
  SELECT cls, support, n, coalesce(t::DOUBLE / nullif(t + f_pos, 0), 0) AS precision,
         coalesce(t::DOUBLE / nullif(t + f_neg, 0), 0) AS recall,
         coalesce(2.0 * t / nullif(2 * t + f_pos + f_neg, 0), 0)::DOUBLE AS f1 FROM c
)
SELECT cls::VARCHAR AS label, precision, recall, f1 AS f1_score, support::BIGINT AS support FROM m1
UNION ALL SELECT 'accuracy', NULL, NULL, (SELECT coalesce((tp + tn)::DOUBLE / nullif(n, 0), 0) FROM k), max(n) FROM m1
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), max(n) FROM m1
UNION ALL SELECT 'weighted avg', coalesce(sum(precision * support) / nullif(max(n), 0), 0),
                 coalesce(sum(recall * support) / nullif(max(n), 0), 0),
                 coalesce(sum(f1 * support) / nullif(max(n), 0), 0), max(n) FROM m1
