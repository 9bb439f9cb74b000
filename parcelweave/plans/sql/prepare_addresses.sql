SELECT
    gid,
    concat_ws(' ', addrnocom, stnamecom, uspspn, uspsst, zip5) AS address,
    length(rtrim(address, ' ')) > 171 AS too_long,
    CASE WHEN longitude IS NULL OR latitude IS NULL THEN 0 ELSE longitude END AS lng,
    CASE WHEN longitude IS NULL OR latitude IS NULL THEN 0 ELSE latitude END AS lat,
    pin
FROM addresses
