-- uses: standardize_addresses
WITH streets AS (
    SELECT
        street,
        bool_or(dataset = 'canonical') AS known,
        list_distinct([substr(' ' || street || ' ', i + 1, 3) FOR i IN range(length(street))]) AS grams
    FROM standardize_addresses
    WHERE street IS NOT NULL
    GROUP BY street
), spread AS (
    SELECT street, known, len(grams) AS size, unnest(grams) AS gram FROM streets
)
SELECT
    m.street AS messy_street,
    c.street AS canonical_street,
    count(*) / (m.size + c.size - count(*)) AS jaccard
FROM spread m JOIN spread c USING (gram)
WHERE c.known AND NOT m.known
GROUP BY m.street, c.street, m.size, c.size
HAVING jaccard >= 0.5
