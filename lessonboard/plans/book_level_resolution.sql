SELECT r.book_name, r.options, r.book_key, CAST(v.level_rank AS INTEGER) AS level_rank, v.level
FROM book_resolution r JOIN vocab_levels v ON v.book_key = r.book_key
