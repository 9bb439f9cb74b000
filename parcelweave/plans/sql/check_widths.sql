-- uses: prepare_buildings, prepare_addresses
WITH declared AS (
    SELECT 'taxes' AS table_name, unnest([
        {'column_name': 'pin', 'declared_width': 14, 'text': pin},
        ('mailing_address', 50, mailing_address),
        ('property_location', 50, property_location),
        ('township', 13, township),
        ('property_class_description', 150, property_class_description),
        ('triennial', 4, triennial),
        ('neighborhood', 3, neighborhood),
        ('tax_code', 5, tax_code),
        ('residence_type', 25, residence_type),
        ('building_use', 15, building_use),
        ('exterior_construction', 15, exterior_construction),
        ('basement_description', 30, basement_description),
        ('attic_description', 25, attic_description),
        ('garage_description', 20, garage_description)
    ], recursive := true)
    FROM taxes
    UNION ALL
    SELECT 'buildings', 'address', 60, address FROM prepare_buildings
    UNION ALL
    SELECT 'addresses', 'address', 171, address FROM prepare_addresses
)
SELECT
    table_name,
    column_name,
    declared_width,
    count(text) AS filled,
    count(*) FILTER (length(rtrim(text, ' ')) > declared_width) AS violations,
    max(length(rtrim(text, ' ')))::INT AS longest
FROM declared
GROUP BY table_name, column_name, declared_width
