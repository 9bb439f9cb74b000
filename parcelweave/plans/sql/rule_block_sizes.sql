-- uses: rule_keys
SELECT
    rule_name,
    key,
    count(key) FILTER (dataset = 'messy') AS buildings,
    count(key) FILTER (dataset = 'canonical') AS addresses
FROM rule_keys
GROUP BY ALL
