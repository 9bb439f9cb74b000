-- uses: block_maps, score_pairs, links, latest_assessments
WITH scored AS (
    SELECT messy_id, count(*) AS pairs, max(confidence) AS best FROM score_pairs GROUP BY ALL
)
SELECT
    b.gid,
    coalesce(pairs, 0) AS candidates,
    best AS best_confidence,
    CASE
        WHEN b.gid NOT IN (SELECT gid FROM block_maps WHERE dataset = 'messy') THEN 'no_key'
        WHEN pairs IS NULL THEN 'no_candidate'
        WHEN canonical_id IS NULL THEN 'low_confidence'
        WHEN a.pin IS NULL THEN 'no_pin'
        WHEN tax_rows IS NULL THEN 'no_tax_row'
        ELSE 'combined'
    END AS outcome,
    coalesce(tax_rows, 0) AS property_rows
FROM buildings b
LEFT JOIN scored s ON s.messy_id = b.gid
LEFT JOIN links l ON l.messy_id = b.gid
LEFT JOIN addresses a ON a.gid = canonical_id
LEFT JOIN latest_assessments t ON t.pin = rtrim(a.pin, ' ')
