-- uses: score_pairs, link_records
SELECT messy_id, canonical_id, confidence, m.address AS messy_address, c.address AS canonical_address
FROM score_pairs
ANTI JOIN pair_labels USING (messy_id, canonical_id)
JOIN link_records m ON m.dataset = 'messy' AND m.gid = messy_id
JOIN link_records c ON c.dataset = 'canonical' AND c.gid = canonical_id
ORDER BY abs(confidence - 0.5), messy_id, canonical_id
LIMIT 500
