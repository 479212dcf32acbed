SELECT * FROM score_ranges
