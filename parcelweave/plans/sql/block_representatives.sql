-- uses: block_maps, link_records
SELECT
    dataset, block_key, count(*) AS records, max(address) AS address, avg(lng) AS lng, avg(lat) AS lat
FROM block_maps JOIN link_records USING (dataset, gid)
GROUP BY ALL
