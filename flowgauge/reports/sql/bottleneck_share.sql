WITH tenths AS (
    SELECT status, sum(round(hours_in_status * 10)) AS total, round(total / count(*)) AS mean
    FROM {{time_in_status}}
    WHERE hours_in_status IS NOT NULL
    GROUP BY status
)
SELECT status,
       round(1000 * mean / nullif(sum(mean) OVER (), 0)) / 10 AS pct_of_means,
       round(1000 * total / nullif(sum(total) OVER (), 0)) / 10 AS pct_of_hours
FROM tenths
