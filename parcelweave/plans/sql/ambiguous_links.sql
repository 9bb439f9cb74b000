-- uses: score_pairs
SELECT
    messy_id,
    count(*) AS contenders,
    list(canonical_id ORDER BY confidence DESC, canonical_id)[1] AS best_id,
    list(confidence ORDER BY confidence DESC)[1] AS best_confidence,
    list(canonical_id ORDER BY confidence DESC, canonical_id)[2] AS second_id,
    list(confidence ORDER BY confidence DESC)[2] AS second_confidence,
    count(DISTINCT rtrim(pin, ' ')) AS pins
FROM score_pairs JOIN addresses ON gid = canonical_id
WHERE confidence > 0.8
GROUP BY messy_id
HAVING contenders > 1
