-- uses: compared_records
SELECT dataset, gid, '1:' || house || ':' || left(street, 3) AS block_key
FROM compared_records
WHERE house IS NOT NULL AND street IS NOT NULL
UNION ALL
SELECT dataset, gid, '2:' || floor(1000 * lat)::BIGINT || ':' || floor(1000 * lng)::BIGINT
FROM compared_records
WHERE lat IS NOT NULL
