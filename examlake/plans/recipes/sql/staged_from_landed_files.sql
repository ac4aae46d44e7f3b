SELECT * FROM {{school_exam_stage_zone}}
