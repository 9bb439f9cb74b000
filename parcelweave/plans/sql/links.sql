-- uses: top_matches
SELECT messy_id, canonical_id, confidence FROM top_matches WHERE accepted
