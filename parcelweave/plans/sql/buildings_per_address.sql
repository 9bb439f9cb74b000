-- uses: links, link_records, prepare_addresses
SELECT a.gid, a.address, count(messy_id) AS buildings, avg(b.lng) AS lng, avg(b.lat) AS lat
FROM prepare_addresses a
LEFT JOIN links ON canonical_id = a.gid
LEFT JOIN link_records b ON b.dataset = 'messy' AND b.gid = messy_id
GROUP BY ALL
