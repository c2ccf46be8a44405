"""Brute-force reference implementations of selected corpus queries in DuckDB SQL."""

_LINKS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingled AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i : i + 4], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingled USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id, b.doc_id AS partner, count(*) AS overlap
    FROM shingled a JOIN shingled b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY 1, 2
), links AS (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = partner
    WHERE 100 * overlap >= 75 * (a.n_shingles + b.n_shingles - overlap)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = reached.other
), grouped AS (
    SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2
)
"""

NEAR_DUPLICATE_GROUPS = f"{_LINKS} FROM grouped"

NEAR_DUPLICATE_LINKS = f"""{_LINKS}
SELECT doc_id, n_shingles, component_id, count(partner) AS n_links
FROM grouped LEFT JOIN links USING (doc_id) GROUP BY 1, 2, 3
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' '))) AS run
    FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM runs doc JOIN runs item ON doc.run = item.run WHERE item.is_item AND NOT doc.is_item
), counted AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY 1
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * counted.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN counted USING (id) WHERE NOT is_item
"""
