SELECT * FROM {{cohort_features_narrow}}
