-- uses: candidate_pairs, link_records
SELECT
    messy_id,
    m.address,
    list(canonical_id ORDER BY canonical_id) AS canonical_ids,
    list(c.address ORDER BY canonical_id) AS canonical_addresses,
    count(*)::INT AS candidates
FROM candidate_pairs
JOIN link_records m ON m.dataset = 'messy' AND m.gid = messy_id
JOIN link_records c ON c.dataset = 'canonical' AND c.gid = canonical_id
GROUP BY ALL
