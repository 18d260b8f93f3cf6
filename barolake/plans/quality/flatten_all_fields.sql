WITH RECURSIVE nodes AS (
    SELECT endpoint, request_id, NULL::VARCHAR AS field_path, document AS node
    FROM responses WHERE outcome = 'ok'
    UNION ALL
    SELECT endpoint, request_id, concat_ws('.', field_path, unnest(json_keys(node))),
           unnest(json_extract(node, '$.*'))
    FROM nodes WHERE json_type(node) = 'OBJECT'
)
SELECT endpoint, request_id, field_path,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY') THEN lower(kind)
            ELSE 'number' END AS json_type,
       CASE WHEN kind IN ('VARCHAR', 'BOOLEAN') THEN node ->> '$' END AS text_value,
       TRY_CAST(node::VARCHAR AS DOUBLE) AS number_value,
       CASE WHEN kind = 'ARRAY' THEN json_array_length(node)::INTEGER END AS n_items,
       CASE WHEN kind = 'ARRAY' THEN node::VARCHAR END AS array_json
FROM (SELECT *, json_type(node) AS kind FROM nodes)
WHERE kind <> 'OBJECT'
