WITH cells AS (
    SELECT 'addresses' AS table_name, * FROM (
        UNPIVOT (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS "\0" FROM addresses)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
    UNION ALL
    SELECT 'buildings', * FROM (
        UNPIVOT (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS "\0" FROM buildings)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
    UNION ALL
    SELECT 'taxes', * FROM (
        UNPIVOT (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS "\0" FROM taxes)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
), typed AS (
    SELECT
        table_name,
        column_name,
        cell.type = 'VARCHAR' AS is_text,
        CASE WHEN NOT is_text AND cell.text IN ('0.0', '-0.0') THEN '0' ELSE cell.text END AS text
    FROM cells
    WHERE column_name <> 'geom'
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(text) AS null_values,
    count(*) FILTER (trim(text, ' ') = '') AS blank_values,
    count(*) FILTER (NOT is_text AND text = '0') AS zero_values,
    count(DISTINCT text) AS distinct_values
FROM typed
GROUP BY ALL
