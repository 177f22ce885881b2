SELECT student, lesson_date, source_rank, row_no, previous_class, class_code
FROM (
    SELECT *,
        lag(class_code) OVER w AS previous_class,
        row_number() OVER w AS n
    FROM prepared
    WINDOW w AS (PARTITION BY student ORDER BY lesson_date, source_rank, row_no)
)
WHERE n > 1 AND previous_class IS DISTINCT FROM class_code
