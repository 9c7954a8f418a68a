WITH issues AS (
    SELECT *, lag(issue) OVER (PARTITION BY file ORDER BY issue) AS previous
    FROM (SELECT DISTINCT file_name AS file, issued_at AS issue FROM trips_reissued)
),
copies AS (
    SELECT
        v.* EXCLUDE (issued_at), issue,
        count(*) FILTER (issued_at IS NOT DISTINCT FROM previous) AS was, count(*) FILTER (issued_at = issue) AS now
    FROM flagged_versions v
    JOIN issues USING (file)
    GROUP BY ALL
)
SELECT
    file, issue AS issued_at,
    sum(least(was, now))::BIGINT AS kept,
    sum(greatest(was - now, 0))::BIGINT AS removed,
    sum(greatest(now - was, 0))::BIGINT AS added,
    sum(greatest(was - now, 0) * flag_any::INTEGER)::BIGINT AS removed_flagged,
    sum(greatest(now - was, 0) * flag_any::INTEGER)::BIGINT AS added_flagged
FROM copies
GROUP BY file, issue
