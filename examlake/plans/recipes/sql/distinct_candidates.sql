SELECT DISTINCT * FROM candidates
