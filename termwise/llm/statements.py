"""DuckDB SQL reference implementations of selected jobs.

The queries use brute-force comparison and serve as an independent check on small datasets.
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        if(len(words) < 2, words, [words[k] || ' ' || words[k + 1] FOR k IN range(1, len(words))])
    ) AS shingle
    FROM texts
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1)::INTEGER AS k,
           unnest([array_to_string(words[j:j + 12], ' ') FOR j IN range(1, len(words) - 11)]) AS run
    FROM texts
),
judged AS (
    SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS is_repeat
    FROM places
),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY k ROWS 12 PRECEDING) AS removed
    FROM judged
),
spans AS (
    SELECT doc_id, {'start': min(k) - 1, 'end': max(k)} AS span
    FROM (
        SELECT *, k - row_number() OVER (PARTITION BY doc_id ORDER BY k) AS island
        FROM marked
        WHERE removed
    )
    GROUP BY doc_id, island
),
totals AS (
    SELECT doc_id, count(k) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY k) FILTER (NOT removed), ''))
               AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id
)
SELECT totals.*, coalesce(repeats, []) AS repeats
FROM totals
LEFT JOIN (SELECT doc_id, list(span ORDER BY span) AS repeats FROM spans GROUP BY doc_id)
    USING (doc_id)
"""
