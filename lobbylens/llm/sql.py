"""DuckDB SQL reference implementations of the corpus queries, used as test oracles."""

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_zip(words[:greatest(len(words) - 1, 1)], words[2:])) AS shingle
    FROM words),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b ON a.shingle IS NOT DISTINCT FROM b.shingle
    GROUP BY ALL),
links AS (
    SELECT common.doc_id, other
    FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.size >= 80 * (a.size + b.size - common.size)),
reached AS (
    SELECT doc_id, other FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other),
roots AS (SELECT doc_id, min(other) AS root FROM reached GROUP BY doc_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(root, doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN roots USING (doc_id)
"""

BASE_LICENSE_PLACES = r"""
WITH
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
labelled AS (
    SELECT doc_id, len(words) AS n_words, list_transform(range(len(words)), lambda place: CASE
        WHEN words[place + 1:place + 4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
        WHEN words[place + 1:place + 4] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
        WHEN words[place + 1:place + 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END) AS labels
    FROM words),
placed AS (
    SELECT *, list_filter(range(n_words), lambda place: labels[place + 1] IS NOT NULL) AS places
    FROM labelled)
SELECT doc_id, n_words, len(places) AS n_base, places[1] AS first_word, places[-1] AS last_word,
    coalesce(array_to_string(list_sort(list_distinct(labels)), ','), '') AS base_labels
FROM placed
"""
