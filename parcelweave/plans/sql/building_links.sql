-- uses: links
SELECT gid, canonical_id AS address_gid, confidence AS match_confidence
FROM buildings LEFT JOIN links ON messy_id = gid
