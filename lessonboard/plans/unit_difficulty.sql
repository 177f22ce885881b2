, tests AS (
    SELECT DISTINCT student, test_date, book_name, unnest(range(range_start, range_end + 1)) AS unit
    FROM schedule
    WHERE range_end >= range_start AND book_name IN (SELECT book_name FROM vocab_book_names)
)
SELECT book_name, unit, count(*) AS lessons, count(DISTINCT student) AS students,
    avg(vocab) AS mean_vocab, count(*) FILTER (vocab < 94) AS below_cut
FROM tests JOIN kept k USING (student)
WHERE k.lesson_date = test_date AND vocab IS NOT NULL AND status NOT IN ('pending', 'absent')
GROUP BY book_name, unit
