-- uses: block_sizes
SELECT
    left(block_key, 1)::INT AS rule_no,
    CASE WHEN size = 0 THEN 0 ELSE (2 ^ floor(log2(size)))::BIGINT END AS size_class,
    count(*) AS blocks,
    sum(buildings)::BIGINT AS buildings,
    sum(addresses)::BIGINT AS addresses,
    sum(size)::BIGINT AS pairs,
    first(block_key ORDER BY size DESC, block_key) AS largest_key
FROM (SELECT *, buildings * addresses AS size FROM block_sizes)
GROUP BY ALL
