SELECT student, CAST(count(*) AS BIGINT) AS tests,
    min(test_date) AS first_test_date, max(test_date) AS last_test_date
FROM schedule
WHERE student IS NOT NULL AND student NOT IN (SELECT student FROM prepared)
GROUP BY student
