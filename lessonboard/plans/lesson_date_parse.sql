SELECT raw_date, any_value(lesson_date) AS lesson_date, count(*) AS rows
FROM dated
GROUP BY raw_date
