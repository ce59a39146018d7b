-- Clock hours until the ticket's next change, credited to the status entered. Null while open.
--
-- A change that another follows within its clock hour lasts 0 hours, whichever comes next. So only
-- an hour's last changes are put in order per ticket, and a busy ticket never fills one task. To
-- spread a burst, or the copies of one row, an hour is searched in 64 lanes; any lanes will do.
WITH changes AS (
    SELECT *, $clock_hour AS clock_hour, spark_partition_id() % 64 AS lane
    FROM ${schema}stg_changelog
), marked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY issue_key, clock_hour, lane ORDER BY changed_at DESC, change_id DESC
           ) > 1 AS is_followed
    FROM changes
)
SELECT change_id,
       issue_key,
       to_status_canon AS status,
       if(is_followed, 0, lead(clock_hour) OVER (
           PARTITION BY issue_key, if(is_followed, clock_hour * 64 + lane, NULL)
           ORDER BY changed_at, change_id
       ) - clock_hour) AS hours_in_status
FROM marked
