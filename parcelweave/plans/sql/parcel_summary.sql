-- uses: links, latest_assessments
SELECT
    t.pin,
    count(*) AS buildings,
    count(DISTINCT a.gid) AS addresses,
    min(year_built) FILTER (year_built > 0) AS oldest_year,
    max(stories) FILTER (stories > 0) AS max_stories,
    tax_rows,
    current_market_value
FROM links
JOIN buildings b ON b.gid = messy_id
JOIN addresses a ON a.gid = canonical_id
JOIN latest_assessments t ON t.pin = rtrim(a.pin, ' ')
GROUP BY ALL
