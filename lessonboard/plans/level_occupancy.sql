SELECT d.lesson_date, CAST(v.level_rank AS INTEGER) AS level_rank, v.book_key, v.level,
    EXISTS (
        SELECT 1 FROM prepared p JOIN held_levels h USING (student)
        WHERE p.lesson_date = d.lesson_date AND h.level_rank = v.level_rank
    ) AS active
FROM (SELECT DISTINCT lesson_date FROM prepared) d, vocab_levels v
