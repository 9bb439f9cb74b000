-- uses: block_maps, link_records
SELECT gid AS blocked_record_id, list(block_key ORDER BY block_key) AS block_keys, address, lng, lat
FROM block_maps JOIN link_records USING (dataset, gid)
WHERE dataset = 'messy'
GROUP BY ALL
