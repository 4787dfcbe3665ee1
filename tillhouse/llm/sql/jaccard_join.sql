WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(range(1, greatest(len(words) - 4, least(len(words), 1)) + 1),
                                                lambda start: array_to_string(words[start:start + 4], ' '))) AS shingles
    FROM texts
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id AS one, other.doc_id AS other
    FROM postings one JOIN postings other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT links.other, origin FROM reached JOIN links ON links.one = reached.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, group_size
FROM sets
JOIN (SELECT doc_id, min(origin) AS component_id, count(*) AS group_size FROM reached GROUP BY doc_id) USING (doc_id)
