WITH RECURSIVE nodes AS (
    SELECT endpoint, request_id, run_utc, NULL::VARCHAR AS field_path, document AS node
    FROM responses WHERE outcome = 'ok'
    UNION ALL
    SELECT endpoint, request_id, run_utc,
           if(member IS NULL, field_path || '[]', concat_ws('.', field_path, member)), child
    FROM (
        SELECT * EXCLUDE (node), unnest(json_keys(node)) AS member,
               unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM nodes
    )
)
SELECT endpoint, field_path,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(DISTINCT request_id) AS n_documents,
       min(run_utc) AS first_run_utc, max(run_utc) AS last_run_utc
FROM (SELECT *, json_type(node) AS kind FROM nodes)
WHERE kind NOT IN ('OBJECT', 'ARRAY')
GROUP BY ALL
