WITH RECURSIVE texts AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS shingle
    FROM placed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY row_number() OVER along <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
