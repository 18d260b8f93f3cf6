WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingle_sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(words[i + 1:i + 5], ' ')
                          FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS members
    FROM texts
),
shingles AS (
    SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM shingle_sets
),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, len(members) AS n_shingles, min(other_id) AS component_id
FROM shingle_sets JOIN reached USING (doc_id)
GROUP BY ALL
