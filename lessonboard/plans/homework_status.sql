SELECT source_rank, row_no, subject, mark,
    CASE
        WHEN t IS NULL OR t = '' THEN 'empty'
        WHEN t = '미제출' THEN 'not_submitted'
        WHEN lower(t) IN ('미완', 'x') THEN 'incomplete'
        ELSE 'done'
    END AS hw_status
FROM (
    SELECT source_rank, row_no, subject, mark,
        regexp_replace(mark, '^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$', '', 'g') AS t
    FROM (
        SELECT source_rank, row_no, 'context' AS subject, hw_context AS mark FROM prepared
        UNION ALL SELECT source_rank, row_no, 'reading', hw_reading FROM prepared
        UNION ALL SELECT source_rank, row_no, 'grammar', hw_grammar FROM prepared
    )
)
