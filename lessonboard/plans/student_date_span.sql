SELECT student, min(lesson_date) AS first_date, max(lesson_date) AS last_date
FROM prepared GROUP BY student
