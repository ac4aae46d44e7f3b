SELECT row_id, idade2 FROM {{cohort_with_features}}
