-- Member features of each named concept.
SELECT concept, list_sort(list(DISTINCT feature)) AS features, count(DISTINCT feature)::INTEGER AS n_features
FROM concept_vocabulary GROUP BY concept
