SELECT lesson_date, source_rank, row_no, student,
    list_filter(
        [CASE WHEN vocab IS NULL OR vocab < 94 THEN 'vocab' END,
         CASE WHEN spell IS NULL OR spell < 90 THEN 'spell' END,
         CASE WHEN reading IS NULL OR reading < 80 THEN 'reading' END], lambda x: x IS NOT NULL) AS to_retake
FROM kept WHERE retest
