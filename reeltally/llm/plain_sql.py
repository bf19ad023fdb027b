"""Reference implementations of corpus queries in DuckDB SQL, used to verify results in tests."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

JACCARD_COMPONENTS = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[n:n + 3], ' ')
                   FOR n IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)),
reached AS (
    SELECT doc_id, doc_id AS node FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = node)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(node) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL"""

_NORMAL_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH split AS (SELECT doc_id, {_NORMAL_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_NORMAL_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id,
           unnest([array_to_string(words[n:n + width - 1], ' ')
                   FOR n IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM items WHERE width > 0),
runs AS (
    SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS start,
           unnest([array_to_string(words[n:n + width - 1], ' ')
                   FOR n IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM split, (SELECT DISTINCT width FROM items WHERE width > 0)),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM runs JOIN windows USING (phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""
