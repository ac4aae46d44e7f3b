WITH unlabelled AS (SELECT DISTINCT * FROM {{school_exam_stage_zone}})
SELECT * FROM {{labelled_rows}}
