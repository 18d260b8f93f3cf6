WITH cells AS (
    SELECT 'source_observations' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM source_observations)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'warehouse_current', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM warehouse_current)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'warehouse_history', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM warehouse_history)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
present AS (
    SELECT table_name, column_name, data_type
    FROM information_schema.columns SEMI JOIN source_catalog USING (table_name)
)
SELECT table_name, column_name,
       CASE WHEN data_type IS NULL THEN 'gone'
            WHEN sql_type IS NULL THEN 'unlisted'
            ELSE 'listed' END AS status,
       count(cell) AS n_values,
       count(cells.column_name) FILTER (
           cell IS NULL AND NOT is_nullable
           OR length(cell) > TRY_CAST(regexp_extract(sql_type, 'VARCHAR\((\d+)\)', 1) AS INTEGER)
           OR cell IS NOT NULL AND CASE sql_type
               WHEN 'INTEGER' THEN TRY_CAST(cell AS INTEGER) IS NULL OR cell ~ '.*\.\d*[1-9].*'
               WHEN 'BIGINT' THEN TRY_CAST(cell AS BIGINT) IS NULL OR cell ~ '.*\.\d*[1-9].*'
               WHEN 'DOUBLE PRECISION' THEN TRY_CAST(cell AS DOUBLE) IS NULL
               WHEN 'TIMESTAMP' THEN TRY_CAST(cell AS TIMESTAMP) IS NULL END
       ) AS n_violations,
       -- This takes a primary key to be one column.
       if(bool_or(is_primary_key), count(cell) - count(DISTINCT cell), 0) AS n_repeated_keys
FROM present
FULL JOIN source_catalog USING (table_name, column_name)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
