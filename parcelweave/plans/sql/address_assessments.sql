-- uses: prepare_addresses
SELECT
    gid,
    address,
    lng,
    lat,
    rtrim(a.pin, ' ') AS pin,
    t.pin IS NOT NULL AS assessed,
    assessment_year,
    pass,
    property_class,
    current_market_value
FROM prepare_addresses a LEFT JOIN taxes t ON rtrim(t.pin, ' ') = rtrim(a.pin, ' ')
