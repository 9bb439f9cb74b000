-- uses: parcel_summary, latest_assessments
SELECT
    pin,
    oldest_year,
    assessment_year::BIGINT - building_age AS assessor_year,
    assessor_year - oldest_year AS years_apart
FROM parcel_summary JOIN latest_assessments USING (pin)
WHERE years_apart NOT BETWEEN -10 AND 10
