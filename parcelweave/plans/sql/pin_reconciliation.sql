WITH a AS (
    SELECT rtrim(pin, ' ') AS pin, count(*) AS n FROM addresses WHERE pin IS NOT NULL GROUP BY 1
), t AS (
    SELECT rtrim(pin, ' ') AS pin, count(*) AS n FROM taxes WHERE pin IS NOT NULL GROUP BY 1
)
SELECT
    pin,
    coalesce(a.n, 0) AS address_rows,
    coalesce(t.n, 0) AS tax_rows,
    address_rows * tax_rows AS joined_rows,
    CASE
        WHEN tax_rows = 0 THEN 'address_only'
        WHEN address_rows = 0 THEN 'tax_only'
        WHEN joined_rows = 1 THEN 'one_to_one'
        ELSE 'multiplies'
    END AS status,
    regexp_full_match(pin, '[0-9]{14}') AS well_formed
FROM a FULL JOIN t USING (pin)
