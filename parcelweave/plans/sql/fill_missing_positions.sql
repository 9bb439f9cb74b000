-- uses: links, link_records
WITH partners AS (
    SELECT 'messy' AS dataset, messy_id AS gid, 'canonical' AS side, canonical_id AS partner FROM links
    UNION ALL
    SELECT 'canonical', canonical_id, 'messy', messy_id FROM links
)
SELECT r.dataset, r.gid, count(d.lng) AS donors, avg(d.lng) AS lng, avg(d.lat) AS lat
FROM link_records r
LEFT JOIN partners p ON p.dataset = r.dataset AND p.gid = r.gid
LEFT JOIN link_records d ON d.dataset = p.side AND d.gid = p.partner
WHERE r.lng IS NULL
GROUP BY ALL
