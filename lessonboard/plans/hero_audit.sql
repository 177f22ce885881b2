SELECT lesson_date, source_rank, row_no, student, vocab, spell, grammar,
    COALESCE(vocab BETWEEN 99.9 AND 100.1, false) AS vocab_ok,
    COALESCE(spell >= 94.9, false) AS spell_ok,
    status = 'hero' AS is_hero,
    is_late
FROM kept
WHERE attendance IS DISTINCT FROM '결석' AND vocab IS NOT NULL AND spell IS NOT NULL
