WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_no, start,
        count(*) OVER (PARTITION BY row_no, array_to_string(five, ' ')) AS occurrences
    FROM (
        SELECT row_no, unnest(range(1, len(words) - 3)) AS start,
            unnest([words[n:n + 4] FOR n IN range(1, len(words) - 3)]) AS five
        FROM texts
    )
), repeats AS (
    SELECT row_no, count(DISTINCT place) AS n_repeat_words
    FROM (
        SELECT row_no, unnest(range(start, start + 5)) AS place FROM windows WHERE occurrences > 1
    )
    GROUP BY row_no
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
    len(words) < 10 OR 100 * coalesce(repeats.n_repeat_words, 0) > 20 * len(words) AS base_failed
FROM texts LEFT JOIN repeats USING (row_no)
