-- uses: pair_scores, candidate_pairs
SELECT * FROM pair_scores SEMI JOIN candidate_pairs USING (messy_id, canonical_id)
