SELECT row_no,
    student IS NOT NULL AS has_student,
    test_date IS NOT NULL AS has_date,
    has_range,
    CASE WHEN has_range THEN range_end - range_start + 1 END AS span,
    book_name IS NOT NULL AND book_name IN (SELECT book_name FROM vocab_book_names) AS vocab_book,
    student IS NOT NULL AND test_date IS NOT NULL
        AND COALESCE(has_range AND range_end - range_start + 1 >= 10, false) AS comprehensive_key,
    student IS NOT NULL AND test_date IS NOT NULL
        AND COALESCE(book_name IN (SELECT book_name FROM vocab_book_names), false) AS level_candidate
FROM schedule
