-- uses: score_pairs
SELECT
    messy_id,
    (row_number() OVER (PARTITION BY messy_id ORDER BY confidence DESC, canonical_id))::INT
        AS match_rank,
    canonical_id,
    confidence,
    match_rank = 1 AND confidence > 0.8 AS accepted
FROM score_pairs
QUALIFY match_rank <= 3
