-- uses: latest_assessments, link_records
WITH placed AS (
    SELECT rtrim(a.pin, ' ') AS pin, lng, lat
    FROM addresses a JOIN link_records USING (gid)
    WHERE dataset = 'canonical' AND lng IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rtrim(a.pin, ' ') ORDER BY gid) = 1
)
SELECT
    floor(500 * lat)::INT AS cell_y,
    floor(500 * lng)::INT AS cell_x,
    count(*) AS parcels,
    sum(current_market_value)::BIGINT AS total_value,
    max(current_market_value) AS max_value
FROM placed JOIN latest_assessments USING (pin)
GROUP BY ALL
