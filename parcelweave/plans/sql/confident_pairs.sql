-- uses: score_pairs
SELECT messy_id, canonical_id, confidence FROM score_pairs WHERE confidence > 0.8
