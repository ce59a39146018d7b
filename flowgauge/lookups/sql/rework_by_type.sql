SELECT issue_type, count(*) AS tickets, round(avg(is_rework * 1000)) / 10 AS rework_pct
FROM {{ticket_facts}}
GROUP BY issue_type
