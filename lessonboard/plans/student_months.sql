SELECT student, month,
    CAST(row_number() OVER (PARTITION BY student ORDER BY month DESC) AS INTEGER) AS position
FROM (SELECT DISTINCT student, CAST(date_trunc('month', lesson_date) AS DATE) AS month FROM prepared)
