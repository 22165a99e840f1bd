"""Brute-force DuckDB SQL reference implementations of the two deduplication jobs, over the ``documents`` view."""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), {_WORD_PATTERN}) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, words[start:start + 4] AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS start FROM worded WHERE len(words) > 0)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized one JOIN sized other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), components AS (
    WITH RECURSIVE reached AS (
        SELECT doc_id, doc_id AS origin FROM documents
        UNION SELECT partner, origin FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY ALL
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = c.doc_id) AS n_shingles, component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = c.doc_id) AS n_links
FROM components c
"""

REPEATED_PASSAGE_REMOVAL_SQL = f"""
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING)
        AS passage
    FROM placed
), repeats AS (
    SELECT *, place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
