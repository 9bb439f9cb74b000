-- uses: rule_block_sizes, covered_matches
SELECT
    rule_name,
    sum(buildings * addresses)::BIGINT AS pairs,
    pairs / ((SELECT count(*) FROM buildings) * (SELECT count(*) FROM addresses)) AS pair_share,
    (SELECT count(*) FROM covered_matches c WHERE c.rule_name = s.rule_name) AS matches_covered
FROM rule_block_sizes s
GROUP BY rule_name
