-- Admissions of known patients with age, gender and whole hours of stay.
SELECT a.subject_id, a.hadm_id, p.anchor_age AS age, p.gender, a.race, a.insurance, a.admission_type,
       date_sub('hour', a.admittime, a.dischtime)::BIGINT AS los_hours, a.hospital_expire_flag
FROM admissions a JOIN patients p ON a.subject_id = p.subject_id
