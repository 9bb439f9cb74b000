-- uses: block_maps, block_sizes, shared_blocks, score_pairs
WITH dropped AS (
    SELECT block_key FROM block_sizes WHERE addresses > 50
)
SELECT
    messy_id,
    canonical_id,
    confidence,
    messy_id IN (SELECT gid FROM block_maps JOIN dropped USING (block_key) WHERE dataset = 'messy')
        AS lost_key
FROM score_pairs
SEMI JOIN (FROM shared_blocks ANTI JOIN dropped USING (block_key)) USING (messy_id, canonical_id)
WHERE confidence > 0.8
QUALIFY row_number() OVER (PARTITION BY messy_id ORDER BY confidence DESC, canonical_id) = 1
