SELECT
    messy_id,
    canonical_id,
    CASE
        WHEN bool_and(label = 'match') THEN 'match'
        WHEN bool_and(label = 'distinct') THEN 'distinct'
        ELSE 'unsure'
    END AS label,
    label_round
FROM (
    FROM pair_labels
    QUALIFY label_round = max(label_round) OVER (PARTITION BY messy_id, canonical_id)
)
GROUP BY messy_id, canonical_id, label_round
