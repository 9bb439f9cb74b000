-- uses: block_maps
SELECT m.gid AS messy_id, c.gid AS canonical_id, block_key
FROM block_maps m JOIN block_maps c USING (block_key)
WHERE m.dataset = 'messy' AND c.dataset = 'canonical'
