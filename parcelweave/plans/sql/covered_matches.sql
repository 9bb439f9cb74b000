-- uses: rule_keys, merge_labels
SELECT m.rule_name, messy_id, canonical_id
FROM merge_labels
JOIN rule_keys m ON m.dataset = 'messy' AND m.gid = messy_id
SEMI JOIN rule_keys c
    ON c.dataset = 'canonical' AND c.gid = canonical_id AND c.rule_name = m.rule_name AND c.key = m.key
WHERE label = 'match'
