WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, list_filter([
        IF(len(words) < 200, 'A', NULL),
        IF(100 * len(list_distinct(words)) < 50 * len(words), 'B', NULL),
        IF(100 * len(regexp_extract_all(content, '[A-Z]')) > 2 * length(content), 'C', NULL),
        IF(regexp_matches(content, '[#%&*|\x24]'), 'D', NULL),
        IF(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', NULL)
    ], lambda letter: letter IS NOT NULL) AS failed
    FROM texts
    LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
), fates AS (
    SELECT *, instr(filter_order, letter)::INTEGER AS step,
        coalesce(list_min(list_transform(failed, lambda other: instr(filter_order, other))), 6) AS removed_at
    FROM judged, orders, letters
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step,
    count(*) FILTER (removed_at > step) AS kept,
    count(*) FILTER (removed_at = step) AS removed,
    count(*) FILTER (removed_at < step AND list_contains(failed, letter)) AS redundant,
    count(*) FILTER (failed = [letter]) AS unique_fails,
    count(*) FILTER (removed_at = step AND quality = 1) AS good_lost,
    count(*) FILTER (removed_at = step AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step, letter
