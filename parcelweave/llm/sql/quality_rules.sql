-- The rule counts of each document, and its source's failure rate under a beta prior by moments.
WITH texts AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), triples AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS triple
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS words_in_repeats
    FROM repeated, range(3) AS steps(step)
    GROUP BY doc_id
), judged AS (
    SELECT doc_id, host,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(words_in_repeats, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM texts LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT host, count(*)::DOUBLE AS size, count_if(base_failed)::DOUBLE AS failures,
           sum(failures) OVER () / sum(size) OVER () AS mean
    FROM judged WHERE host IS NOT NULL
    GROUP BY host
), spread AS (
    SELECT (sum(size * (failures / size - mean) ** 2 / nullif(mean * (1 - mean), 0)) - (count(*) - 1))
        / nullif(sum(size) - sum(size * size) / sum(size) - (count(*) - 1), 0) AS correlation,
        CASE WHEN correlation IS NULL THEN 2 WHEN correlation <= 0 THEN 1000
             ELSE least(greatest(1 / correlation - 1, 2), 1000) END AS strength
    FROM hosts
), rates AS (
    SELECT host, (failures + mean * strength) / (size + strength) AS host_failure_rate
    FROM hosts, spread
)
SELECT judged.* EXCLUDE (host),
       NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept,
       host,
       host_failure_rate,
       coalesce(host_failure_rate > 0.5, false) AS host_rejected
FROM judged LEFT JOIN rates USING (host)
