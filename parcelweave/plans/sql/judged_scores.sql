-- uses: merge_labels, pair_scores
SELECT messy_id, canonical_id, label, label_round, confidence
FROM merge_labels JOIN pair_scores USING (messy_id, canonical_id)
WHERE label IN ('match', 'distinct')
