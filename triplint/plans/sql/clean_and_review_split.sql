SELECT
    if(flag_any, 'review', 'clean') AS destination, year,
    count(*) FILTER (rule = 'null_pattern') AS "rows", count(*) FILTER (broken) AS reasons
FROM rule_checks
GROUP BY ALL
