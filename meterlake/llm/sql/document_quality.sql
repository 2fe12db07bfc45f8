WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           len(regexp_extract_all(body, '[0-9]')) AS n_digits,
           len(list_filter(words, lambda word: regexp_matches(word, '\pL'))) AS n_letter_words,
           len(list_filter(words, lambda word: length(word) > 1 AND regexp_full_match(word, '\P{Ll}*\p{Lu}\P{Ll}*')))
               AS n_capital_words,
           len(lines) AS n_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '^\s*[-*•‣◦]\s'))) AS n_bullet_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)\s*$'))) AS n_ellipsis_lines
    FROM texts LEFT JOIN covered USING (doc_id)
), ledger AS (
    SELECT *, ((n_words < 50)::INT
               + 2 * (100 * n_repeat_words > 50 * n_words)::INT
               + 4 * (100 * n_symbols > 25 * n_words)::INT
               + 8 * (100 * n_letter_words < 70 * n_words)::INT
               + 16 * (100 * n_capital_words > 40 * n_words)::INT
               + 32 * (100 * n_dup_lines > 30 * n_lines)::INT
               + 64 * (word_chars NOT BETWEEN 3 * n_words AND 12 * n_words)::INT
               + 128 * (100 * n_digits > 20 * word_chars)::INT
               + 256 * (100 * n_bullet_lines > 90 * n_lines)::INT
               + 512 * (100 * n_ellipsis_lines > 30 * n_lines)::INT)::BIGINT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, failures % 4 > 0 AS base_failed,
       failures % 32 = 0 AND bit_count(failures) <= 1 AS kept, failures, 2 AS policy_version
FROM ledger
