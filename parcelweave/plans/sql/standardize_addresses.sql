-- uses: link_records
WITH split AS (
    SELECT
        dataset,
        gid,
        regexp_extract_all(regexp_replace(upper(address), '[.,]', '', 'g'), '[^ \t\n\v\f\r]+') AS words
    FROM link_records
), housed AS (
    SELECT
        dataset,
        gid,
        CASE WHEN regexp_full_match(words[1], '[0-9]+([A-Z]|-[0-9]+)?')
            THEN regexp_extract(words[1], '[0-9]+') END AS house,
        CASE WHEN house IS NULL THEN words ELSE words[2:] END AS rest
    FROM split
), zipped AS (
    SELECT
        dataset,
        gid,
        house,
        CASE WHEN regexp_full_match(rest[-1], '[0-9]{5}') THEN rest[-1] END AS zip,
        CASE WHEN zip IS NULL THEN rest ELSE rest[:-2] END AS middle
    FROM housed
), words AS (
    SELECT dataset, gid, unnest(middle) AS word, generate_subscripts(middle, 1) AS place FROM zipped
), meanings AS (
    SELECT
        dataset,
        gid,
        place,
        coalesce(term_kind, CASE WHEN starts_with(word, '#') THEN 'unit' ELSE 'street' END) AS kind,
        coalesce(short_form, word) AS spelling
    FROM words LEFT JOIN address_terms ON term = word
)
SELECT
    dataset,
    gid,
    house,
    arg_min(spelling, place) FILTER (kind = 'unit') AS unit,
    arg_min(spelling, place) FILTER (kind = 'direction') AS direction,
    string_agg(spelling, ' ' ORDER BY place) FILTER (kind = 'street') AS street,
    arg_min(spelling, place) FILTER (kind = 'street_type') AS street_type,
    arg_min(spelling, place) FILTER (kind = 'city') AS city,
    arg_min(spelling, place) FILTER (kind = 'state') AS state,
    zip
FROM zipped LEFT JOIN meanings USING (dataset, gid)
GROUP BY dataset, gid, house, zip
