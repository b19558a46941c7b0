-- Hours each antibiotic was prescribed per admission, 0 when never.
WITH rx AS (
  SELECT DISTINCT r.pharmacy_id, r.hadm_id, n.abx_column,
         CASE WHEN r.starttime IS NULL OR r.stoptime IS NULL OR r.stoptime < r.starttime THEN 0
              ELSE date_sub('hour', r.starttime, r.stoptime) END::BIGINT AS hours
  FROM prescriptions r JOIN antibiotic_names n ON lower(trim(r.drug)) = n.drug_name
  WHERE r.hadm_id IS NOT NULL
), per_drug AS (
  SELECT hadm_id, abx_column, sum(hours)::BIGINT AS hours FROM rx GROUP BY hadm_id, abx_column
)
SELECT a.hadm_id,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_pip_tazo_hours' THEN d.hours END), 0)::BIGINT AS abx_pip_tazo_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_amp_sulbactam_hours' THEN d.hours END), 0)::BIGINT AS abx_amp_sulbactam_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_ampicillin_hours' THEN d.hours END), 0)::BIGINT AS abx_ampicillin_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_oxacillin_hours' THEN d.hours END), 0)::BIGINT AS abx_oxacillin_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_nafcillin_hours' THEN d.hours END), 0)::BIGINT AS abx_nafcillin_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_cefazolin_hours' THEN d.hours END), 0)::BIGINT AS abx_cefazolin_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_ceftriaxone_hours' THEN d.hours END), 0)::BIGINT AS abx_ceftriaxone_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_cefepime_hours' THEN d.hours END), 0)::BIGINT AS abx_cefepime_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_ceftazidime_hours' THEN d.hours END), 0)::BIGINT AS abx_ceftazidime_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_cefdinir_hours' THEN d.hours END), 0)::BIGINT AS abx_cefdinir_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_meropenem_hours' THEN d.hours END), 0)::BIGINT AS abx_meropenem_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_imipenem_hours' THEN d.hours END), 0)::BIGINT AS abx_imipenem_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_ertapenem_hours' THEN d.hours END), 0)::BIGINT AS abx_ertapenem_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_vancomycin_hours' THEN d.hours END), 0)::BIGINT AS abx_vancomycin_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_gentamicin_hours' THEN d.hours END), 0)::BIGINT AS abx_gentamicin_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_amikacin_hours' THEN d.hours END), 0)::BIGINT AS abx_amikacin_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_tobramycin_hours' THEN d.hours END), 0)::BIGINT AS abx_tobramycin_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_ciprofloxacin_hours' THEN d.hours END), 0)::BIGINT AS abx_ciprofloxacin_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_levofloxacin_hours' THEN d.hours END), 0)::BIGINT AS abx_levofloxacin_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_moxifloxacin_hours' THEN d.hours END), 0)::BIGINT AS abx_moxifloxacin_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_metronidazole_hours' THEN d.hours END), 0)::BIGINT AS abx_metronidazole_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_azithromycin_hours' THEN d.hours END), 0)::BIGINT AS abx_azithromycin_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_clarithromycin_hours' THEN d.hours END), 0)::BIGINT AS abx_clarithromycin_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_linezolid_hours' THEN d.hours END), 0)::BIGINT AS abx_linezolid_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_daptomycin_hours' THEN d.hours END), 0)::BIGINT AS abx_daptomycin_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_colistin_hours' THEN d.hours END), 0)::BIGINT AS abx_colistin_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_doxycycline_hours' THEN d.hours END), 0)::BIGINT AS abx_doxycycline_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_tigecycline_hours' THEN d.hours END), 0)::BIGINT AS abx_tigecycline_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_tmp_smx_hours' THEN d.hours END), 0)::BIGINT AS abx_tmp_smx_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_fluconazole_hours' THEN d.hours END), 0)::BIGINT AS abx_fluconazole_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_micafungin_hours' THEN d.hours END), 0)::BIGINT AS abx_micafungin_hours,
       coalesce(sum(CASE WHEN d.abx_column = 'abx_caspofungin_hours' THEN d.hours END), 0)::BIGINT AS abx_caspofungin_hours
FROM (SELECT DISTINCT hadm_id FROM admissions) a LEFT JOIN per_drug d ON a.hadm_id = d.hadm_id
GROUP BY a.hadm_id
