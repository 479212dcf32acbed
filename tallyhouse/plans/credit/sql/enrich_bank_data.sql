SELECT * EXCLUDE (pulled_at, score) FROM enriched
