-- uses: link_records
-- 0.1 km is less than 0.001 degrees of latitude, so only neighboring rows of that height are paired.
WITH seekers AS (
    SELECT *, floor(1000 * lat) + unnest([-1, 0, 1]) AS band FROM link_records WHERE dataset = 'messy'
), distances AS (
    SELECT
        m.gid AS messy_id,
        c.gid AS canonical_id,
        2 * 6371 * asin(sqrt(
            sin(radians(c.lat - m.lat) / 2) ^ 2
            + cos(radians(m.lat)) * cos(radians(c.lat)) * sin(radians(c.lng - m.lng) / 2) ^ 2
        )) AS km
    FROM seekers m JOIN link_records c ON c.dataset = 'canonical' AND floor(1000 * c.lat) = band
)
SELECT * FROM distances
WHERE km <= 0.1
QUALIFY row_number() OVER (PARTITION BY messy_id ORDER BY km, canonical_id) = 1
