-- uses: judged_scores, candidate_pairs, links
SELECT
    j.messy_id,
    j.canonical_id,
    CASE
        WHEN label = 'distinct' THEN 'false_link'
        WHEN shared_keys IS NULL THEN 'not_blocked'
        WHEN j.confidence <= 0.8 THEN 'low_confidence'
        ELSE 'outranked'
    END AS reason,
    j.confidence,
    l.canonical_id AS linked_id
FROM judged_scores j
LEFT JOIN candidate_pairs c ON c.messy_id = j.messy_id AND c.canonical_id = j.canonical_id
LEFT JOIN links l ON l.messy_id = j.messy_id
WHERE (label = 'match') = (l.canonical_id IS DISTINCT FROM j.canonical_id)
