SELECT
    row_number() OVER (ORDER BY pin, assessment_year, pass, current_total) AS row_id,
    pin,
    assessment_year,
    pass,
    current_total
FROM taxes
