SELECT lesson_date, student,
    CAST(row_number() OVER (PARTITION BY lesson_date ORDER BY student) AS INTEGER) AS position
FROM (SELECT DISTINCT lesson_date, student FROM prepared)
