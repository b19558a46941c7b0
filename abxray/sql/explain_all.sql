-- CIU of every feature of four resistant test rows under the fixed checking scorer.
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
, kept AS (
  SELECT key FROM (
    SELECT unnest(map_keys(lab_first)) AS key, unnest(map_values(lab_first)) AS value FROM m
    UNION ALL SELECT unnest(map_keys(lab_max)), unnest(map_values(lab_max)) FROM m)
  GROUP BY key HAVING count(value) > 0
), labs AS (
  SELECT hadm_id, unnest(map_keys(lab_first)) AS key, unnest(map_values(lab_first)) AS vf,
         unnest(map_values(lab_max)) AS vm
  FROM m WHERE hadm_id IN (SELECT hadm_id FROM b)
), fl AS (
  SELECT hadm_id, 'age' AS feature, age::DOUBLE AS value FROM m WHERE hadm_id IN (SELECT hadm_id FROM b)
  UNION ALL SELECT hadm_id, 'los_hours', los_hours::DOUBLE FROM m WHERE hadm_id IN (SELECT hadm_id FROM b)
  UNION ALL SELECT hadm_id, 'hospital_expire_flag', hospital_expire_flag::DOUBLE FROM m
            WHERE hadm_id IN (SELECT hadm_id FROM b)
  UNION ALL SELECT hadm_id, key || '_first', vf FROM labs WHERE key IN (SELECT key FROM kept)
  UNION ALL SELECT hadm_id, key || '_max', vm FROM labs WHERE key IN (SELECT key FROM kept)
  UNION ALL SELECT hadm_id, key || '_first_missing', (vf IS NULL)::INTEGER::DOUBLE FROM labs
            WHERE key IN (SELECT key FROM kept)
  UNION ALL SELECT hadm_id, key || '_max_missing', (vm IS NULL)::INTEGER::DOUBLE FROM labs
            WHERE key IN (SELECT key FROM kept)
), medians AS (
  SELECT feature, median(value) AS fill FROM fl GROUP BY feature HAVING count(value) > 0
), filled AS (
  SELECT fl.hadm_id, fl.feature, coalesce(fl.value, medians.fill) AS value, p.split, p.had_resistance
  FROM fl JOIN medians USING (feature) JOIN p USING (hadm_id)
), ranges AS (
  SELECT feature, min(value) AS lo, max(value) AS hi FROM filled WHERE split = 'train' GROUP BY feature
)
, chosen AS (
  SELECT hadm_id FROM p WHERE split = 'test' AND had_resistance = 1
  ORDER BY ('0x' || substr(md5('42:explain_rows:' || hadm_id), 1, 13))::BIGINT, hadm_id LIMIT 4
), rows AS (
  SELECT f.hadm_id, f.feature, f.value AS inval,
         max(CASE WHEN g.feature = 'lactate_max' THEN g.value END) OVER (PARTITION BY f.hadm_id) AS lac,
         max(CASE WHEN g.feature = 'wbc_max' THEN g.value END) OVER (PARTITION BY f.hadm_id) AS wbc
  FROM filled f JOIN filled g ON f.hadm_id = g.hadm_id AND g.feature IN ('lactate_max', 'wbc_max')
  WHERE f.hadm_id IN (SELECT hadm_id FROM chosen)
), one AS (SELECT DISTINCT hadm_id, feature, inval, lac, wbc FROM rows
), scored AS (
  SELECT o.hadm_id, o.feature, o.inval, r.lo, r.hi,
         least(1.0, greatest(0.0, 0.1 + 0.05 * o.lac + 0.002 * o.wbc))::DOUBLE AS y,
         CASE o.feature WHEN 'lactate_max' THEN least(1.0, greatest(0.0, 0.1 + 0.05 * r.lo + 0.002 * o.wbc))
                        WHEN 'wbc_max' THEN least(1.0, greatest(0.0, 0.1 + 0.05 * o.lac + 0.002 * r.lo)) END AS at_lo,
         CASE o.feature WHEN 'lactate_max' THEN least(1.0, greatest(0.0, 0.1 + 0.05 * r.hi + 0.002 * o.wbc))
                        WHEN 'wbc_max' THEN least(1.0, greatest(0.0, 0.1 + 0.05 * o.lac + 0.002 * r.hi)) END AS at_hi
  FROM one o JOIN ranges r USING (feature)
), ext AS (
  SELECT *, least(y, coalesce(at_lo, y), coalesce(at_hi, y))::DOUBLE AS ymin,
            greatest(y, coalesce(at_lo, y), coalesce(at_hi, y))::DOUBLE AS ymax
  FROM scored
), ciu AS (
  SELECT hadm_id, feature, inval, y AS outval, ymin, ymax, ymax - ymin AS ci,
         CASE WHEN ymax > ymin THEN (y - ymin) / (ymax - ymin) ELSE 0 END AS cu,
         CASE WHEN hi <> lo THEN (inval - lo) / (hi - lo) END AS norm_inval
  FROM ext
)
SELECT hadm_id, feature, inval, outval, ymin, ymax, ci, cu, ci * (cu - 0.5) AS cinfl, norm_inval FROM ciu
