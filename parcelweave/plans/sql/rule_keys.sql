-- uses: compared_records
-- Each record's key under each rule of one or two predicates, null where it has none.
WITH letters AS (
    SELECT *, nullif(regexp_replace(street, '[^A-Z]', '', 'g'), '') AS name FROM compared_records
), coded AS (
    SELECT
        *,
        string_split(translate(
            left(name, 1) || regexp_replace(name[2:], '[HW]', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            '01230120022455012623010202'
        ), '') AS codes,
        [code FOR code, i IN codes IF i > 1 AND code <> '0' AND code <> codes[i - 1]] AS heard
    FROM letters
), single AS (
    SELECT
        dataset,
        gid,
        unnest([
            'cell', 'direction', 'house', 'prefix3', 'prefix5', 'sound', 'street', 'street_type'
        ]) AS rule_name,
        unnest([
            floor(1000 * lat)::BIGINT || ':' || floor(1000 * lng)::BIGINT,
            direction,
            house,
            left(street, 3),
            left(street, 5),
            left(left(name, 1) || coalesce(array_to_string(heard, ''), '') || '000', 4),
            street,
            street_type
        ]) AS key
    FROM coded
)
SELECT * FROM single
UNION ALL
SELECT dataset, gid, a.rule_name || '+' || b.rule_name, a.key || chr(10) || b.key
FROM single a JOIN single b USING (dataset, gid)
WHERE a.rule_name < b.rule_name
