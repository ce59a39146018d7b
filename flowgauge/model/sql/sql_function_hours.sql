SELECT issue_key,
       printf('%.1f', date_diff('microsecond', created, resolved) / 1e6 / 3600)::DOUBLE
           AS open_hours,
       -open_hours AS reversed_hours
FROM issues
