SELECT
    year, rule,
    count(*) FILTER (broken) AS rule_rows,
    count(*) FILTER (broken AND rules_broken = 1) AS sole_rows,
    count(*) FILTER (rules_broken > broken::INTEGER) AS flagged_without,
    100 * flagged_without / count(*) AS flagged_pct_without
FROM rule_checks
GROUP BY year, rule
