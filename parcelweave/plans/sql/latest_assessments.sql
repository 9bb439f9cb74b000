SELECT
    rtrim(t.pin, ' ') AS pin,
    assessment_year,
    pass,
    current_market_value,
    prior_market_value,
    building_age,
    property_class,
    township,
    neighborhood,
    count(*) OVER (PARTITION BY rtrim(t.pin, ' ')) AS tax_rows
FROM taxes t
WHERE t.pin IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY rtrim(t.pin, ' ')
    ORDER BY
        assessment_year DESC, pass DESC, current_market_value DESC, prior_market_value DESC,
        building_age DESC, property_class DESC, township DESC, neighborhood DESC
)
