SELECT response_id, position, term, hit_count, drink_name, glass_name FROM reply_hits
UNION ALL
SELECT response_id, 0, term, hit_count, NULL, NULL FROM replies WHERE coalesce(hit_count, 0) = 0
