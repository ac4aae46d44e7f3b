"""University exam pipelines: zipped downloads, cohort features and reports."""
