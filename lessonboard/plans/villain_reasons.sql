SELECT lesson_date, source_rank, row_no, student,
    COALESCE(vocab < 80, false) AS vocab_under_80,
    COALESCE(spell < 60, false) AS spell_under_60,
    CAST((vocab IS NOT NULL)::INT + (spell IS NOT NULL)::INT + (reading IS NOT NULL)::INT AS INTEGER) AS scored,
    failed_subjects,
    CAST(len(failed_subjects) AS INTEGER) AS failed,
    len(failed_subjects) >= 2 AS multi_fail
FROM (
    SELECT *, list_filter(
        [CASE WHEN vocab < 94 THEN 'vocab' END, CASE WHEN spell < 90 THEN 'spell' END,
         CASE WHEN reading < 80 THEN 'reading' END], lambda x: x IS NOT NULL) AS failed_subjects
    FROM kept WHERE status = 'villain'
)
