-- uses: block_maps
SELECT
    block_key,
    count(*) FILTER (dataset = 'messy') AS buildings,
    count(*) FILTER (dataset = 'canonical') AS addresses
FROM block_maps
GROUP BY ALL
