-- uses: links, prepare_addresses
SELECT
    address,
    lng,
    lat,
    geom AS footprint,
    year_built,
    stories,
    bldg_condi AS building_condition,
    rtrim(t.pin, ' ') AS pin,
    property_class,
    rtrim(tax_code, ' ') AS tax_code,
    property_class_description,
    current_land AS current_land_value,
    current_building AS current_building_value,
    current_total AS current_total_value,
    current_market_value,
    building_age,
    assessment_year,
    building_use,
    neighborhood,
    exterior_construction
FROM links
JOIN buildings b ON b.gid = messy_id
JOIN prepare_addresses a ON a.gid = canonical_id
JOIN taxes t ON rtrim(t.pin, ' ') = rtrim(a.pin, ' ')
