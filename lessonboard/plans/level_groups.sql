SELECT r.lesson_date, h.level_rank, h.level, CAST(count(*) AS BIGINT) AS members,
    string_agg(m.masked, ', ' ORDER BY r.student) AS names
FROM (SELECT DISTINCT lesson_date, student FROM prepared) r
JOIN held_levels h USING (student)
JOIN masks m USING (student)
GROUP BY r.lesson_date, h.level_rank, h.level
