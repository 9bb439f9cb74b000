-- uses: prepare_buildings, prepare_addresses
WITH layers AS (
    SELECT 'messy' AS dataset, gid, address, lng, lat FROM prepare_buildings
    UNION ALL
    SELECT 'canonical', gid, address, lng, lat FROM prepare_addresses
), judged AS (
    SELECT *, abs(lng) <= 180 AND abs(lat) <= 90 AND NOT (lng = 0 AND lat = 0) AS placed FROM layers
)
SELECT
    dataset,
    gid,
    nullif(nullif(address, ''), 'CHICAGO IL') AS address,
    CASE WHEN placed THEN lng END AS lng,
    CASE WHEN placed THEN lat END AS lat
FROM judged
