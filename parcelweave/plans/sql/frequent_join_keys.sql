-- uses: block_maps
SELECT key_source, join_key, count(*) AS estimated_rows
FROM (
    SELECT 'taxes' AS key_source, rtrim(pin, ' ') AS join_key FROM taxes
    UNION ALL
    SELECT 'addresses', rtrim(pin, ' ') FROM addresses
    UNION ALL
    SELECT dataset, block_key FROM block_maps
)
WHERE join_key IS NOT NULL
GROUP BY key_source, join_key
QUALIFY estimated_rows >= sum(estimated_rows) OVER (PARTITION BY key_source) / 500
