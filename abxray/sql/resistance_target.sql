-- Per admission with microbiology: any exact 'R', and sorted distinct organisms and specimen types.
SELECT hadm_id,
       max(CASE WHEN interpretation = 'R' THEN 1 ELSE 0 END)::INTEGER AS had_resistance,
       CASE WHEN count(org_name) > 0 THEN array_to_string(list_sort(list(DISTINCT org_name) FILTER (WHERE org_name IS NOT NULL)), ', ') END AS organisms_cultured,
       CASE WHEN count(spec_type_desc) > 0 THEN array_to_string(list_sort(list(DISTINCT spec_type_desc) FILTER (WHERE spec_type_desc IS NOT NULL)), ', ') END AS specimen_types
FROM microbiologyevents WHERE hadm_id IS NOT NULL GROUP BY hadm_id
