-- uses: top_matches, judged_scores
WITH best AS (
    SELECT t.confidence, label
    FROM top_matches t LEFT JOIN judged_scores USING (messy_id, canonical_id)
    WHERE match_rank = 1
), counted AS (
    SELECT
        threshold::INT AS threshold_percent,
        count(confidence) AS links,
        count(*) FILTER (label = 'match') AS true_links,
        count(*) FILTER (label = 'distinct') AS false_links,
        (SELECT count(*) FROM judged_scores WHERE label = 'match') - true_links AS missed_matches
    FROM range(5, 100, 5) AS thresholds(threshold) LEFT JOIN best ON confidence > threshold / 100
    GROUP BY threshold
)
SELECT
    *,
    true_links / nullif(true_links + false_links, 0) AS link_precision,
    true_links / nullif(true_links + missed_matches, 0) AS link_recall
FROM counted
