-- uses: links, prepare_addresses
SELECT
    messy_id AS building_gid,
    canonical_id AS address_gid,
    confidence AS match_confidence,
    address,
    lng,
    lat,
    geom AS footprint,
    year_built,
    stories,
    bldg_condi AS building_condition,
    rtrim(pin, ' ') AS pin
FROM links
JOIN buildings b ON b.gid = messy_id
JOIN prepare_addresses a ON a.gid = canonical_id
