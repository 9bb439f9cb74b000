-- uses: candidate_pairs, compared_records
-- The default model on every pair that is a candidate or has a verdict. DuckDB counts edits in
-- bytes, so other characters first become lower-case letters, which upper-cased text is free of.
WITH pairs AS (
    SELECT messy_id, canonical_id FROM candidate_pairs
    UNION
    SELECT messy_id, canonical_id FROM pair_labels
), compared AS (
    SELECT
        messy_id,
        canonical_id,
        regexp_replace(m.street || c.street, '[[:ascii:]]', '', 'g') AS wide,
        2 * levenshtein(m.house, c.house) + levenshtein(
            translate(m.street, wide, 'abcdefghijklmnopqrstuvwxyz'),
            translate(c.street, wide, 'abcdefghijklmnopqrstuvwxyz')
        ) AS edits,
        2 * 6371 * asin(sqrt(
            sin(radians(c.lat - m.lat) / 2) ^ 2
            + cos(radians(m.lat)) * cos(radians(c.lat)) * sin(radians(c.lng - m.lng) / 2) ^ 2
        )) AS distance
    FROM pairs
    JOIN compared_records m ON m.dataset = 'messy' AND m.gid = messy_id
    JOIN compared_records c ON c.dataset = 'canonical' AND c.gid = canonical_id
)
SELECT
    messy_id,
    canonical_id,
    coalesce(edits, 0)::INT AS addr,
    coalesce(distance, 0) AS km,
    (edits IS NULL)::INT AS addr_missing,
    (distance IS NULL)::INT AS km_missing,
    1 / (1 + exp(-greatest(
        6 - 2 * addr - 80 * km - 10 * addr * km - 3.5 * addr_missing - 1.5 * km_missing, -50
    ))) AS confidence
FROM compared
