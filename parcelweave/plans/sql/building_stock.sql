-- uses: links, parcel_summary
SELECT
    CASE WHEN year_built > 0 THEN year_built // 10 * 10 END AS decade,
    bldg_condi AS building_condition,
    count(*) AS buildings,
    count(current_market_value) AS valued_buildings,
    sum(current_market_value / p.buildings) AS market_value
FROM buildings b
LEFT JOIN links ON messy_id = b.gid
LEFT JOIN addresses a ON a.gid = canonical_id
LEFT JOIN parcel_summary p ON p.pin = rtrim(a.pin, ' ')
GROUP BY ALL
