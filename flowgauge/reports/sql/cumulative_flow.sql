WITH visits AS {{distinct_visits}},
     days AS (
         SELECT unnest(
                    generate_series(min(entered_at)::DATE, max(entered_at)::DATE, INTERVAL 1 DAY)
                )::DATE AS board_date
         FROM visits
     )
SELECT board_date, squad, status, count(*) AS tickets
FROM visits
JOIN issues USING (issue_key)
JOIN days ON entered_at::DATE <= board_date AND board_date < coalesce(left_at::DATE, 'infinity')
GROUP BY ALL
