SELECT field, count(*) AS changes FROM changelog GROUP BY field
