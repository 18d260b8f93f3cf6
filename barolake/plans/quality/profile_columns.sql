WITH declared AS (
    SELECT table_name, column_name, ordinal_position::INTEGER AS column_pos,
           CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                          WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                          ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('bronze_current', 'bronze_history')
),
cells AS (
    SELECT 'bronze_current' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_current)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bronze_history', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_history)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT d.*, count(c.column_name) AS n_rows,
       n_rows - count(cell) FILTER (data_type <> 'double' OR cell NOT LIKE '%nan') AS n_missing,
       n_rows - n_missing AS n_present
FROM declared d LEFT JOIN cells c USING (table_name, column_name)
GROUP BY d.table_name, d.column_name, column_pos, data_type
