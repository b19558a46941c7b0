-- Lab measurements whose lower-cased item label is a panel label, with admission and value present.
SELECT l.hadm_id, l.charttime, l.valuenum, p.feature_name
FROM labevents l
JOIN d_labitems d ON l.itemid = d.itemid
JOIN lab_panel p ON lower(d.label) = p.match_label
WHERE l.hadm_id IS NOT NULL AND l.valuenum IS NOT NULL
