SELECT student, book_key, level_rank, level FROM held_levels
