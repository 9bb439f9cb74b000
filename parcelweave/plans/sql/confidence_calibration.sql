-- uses: judged_scores
SELECT
    least(floor(10 * confidence), 9)::INT AS band,
    count(*) AS pairs,
    count(*) FILTER (label = 'match') AS matches,
    matches / pairs AS match_share,
    avg(confidence) AS mean_confidence
FROM judged_scores
GROUP BY band
