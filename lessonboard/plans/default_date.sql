SELECT DATE '2026-03-15' AS as_of,
    COALESCE(max(lesson_date) FILTER (WHERE lesson_date <= DATE '2026-03-15'), max(lesson_date)) AS default_date
FROM prepared
