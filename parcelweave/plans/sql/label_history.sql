-- uses: merge_labels
SELECT l.*, count(DISTINCT v.label_round)::INT AS rounds_seen
FROM merge_labels l JOIN pair_labels v USING (messy_id, canonical_id)
GROUP BY ALL
