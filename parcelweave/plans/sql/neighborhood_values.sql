-- uses: latest_assessments, property_table
SELECT
    CASE grouping(township, neighborhood) WHEN 0 THEN 'neighborhood' WHEN 1 THEN 'township'
        ELSE 'all' END AS area_level,
    township,
    neighborhood,
    count(*) AS parcels,
    count(*) FILTER (pin IN (SELECT pin FROM property_table)) AS linked_parcels,
    sum(current_market_value)::BIGINT AS total_value,
    median(current_market_value::DOUBLE) AS median_value,
    sum(current_market_value) FILTER (prior_market_value IS NOT NULL)
        / nullif(sum(prior_market_value) FILTER (current_market_value IS NOT NULL), 0) AS value_ratio
FROM latest_assessments
GROUP BY ROLLUP (township, neighborhood)
