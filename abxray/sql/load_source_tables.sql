-- Stored row count of each clinical source table, repeated rows included.
SELECT 'patients' AS table_name, count(*)::BIGINT AS row_count FROM patients
UNION ALL SELECT 'admissions', count(*) FROM admissions
UNION ALL SELECT 'd_labitems', count(*) FROM d_labitems
UNION ALL SELECT 'labevents', count(*) FROM labevents
UNION ALL SELECT 'microbiologyevents', count(*) FROM microbiologyevents
UNION ALL SELECT 'prescriptions', count(*) FROM prescriptions
UNION ALL SELECT 'lab_panel', count(*) FROM lab_panel
