, taken AS (
    SELECT s.student, s.book_name, s.range_start, s.range_end
    FROM schedule s
    WHERE s.test_date <= DATE '2026-03-15' AND s.book_name <> '' AND s.range_end >= s.range_start
      AND EXISTS (SELECT 1 FROM classified c
                  WHERE c.student = s.student AND c.lesson_date = s.test_date AND c.status NOT IN ('absent', 'pending'))
),
spans AS (
    SELECT student, book_name, count(*) AS tests, min(range_start) AS first_unit, max(range_end) AS last_unit
    FROM taken GROUP BY ALL
),
units AS (
    SELECT DISTINCT student, book_name, unnest(range(range_start, range_end + 1)) AS unit FROM taken
),
missing AS (
    SELECT student, book_name, unit, unit - row_number() OVER (PARTITION BY student, book_name ORDER BY unit) AS run
    FROM (SELECT student, book_name, unnest(range(first_unit, last_unit + 1)) AS unit FROM spans)
    ANTI JOIN units USING (student, book_name, unit)
),
runs AS (
    SELECT student, book_name, min(unit) AS from_unit, min(unit) || '-' || max(unit) AS text
    FROM missing GROUP BY student, book_name, run
)
SELECT student, book_name, tests, first_unit, last_unit,
    (SELECT count(*) FROM units u WHERE u.student = s.student AND u.book_name = s.book_name) AS units_tested,
    COALESCE((SELECT list(text ORDER BY from_unit) FROM runs r WHERE r.student = s.student AND r.book_name = s.book_name), []) AS skipped
FROM spans s
