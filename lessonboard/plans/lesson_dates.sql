SELECT lesson_date, CAST(row_number() OVER (ORDER BY lesson_date) AS INTEGER) AS position
FROM (SELECT DISTINCT lesson_date FROM prepared)
