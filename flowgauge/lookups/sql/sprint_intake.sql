SELECT sprint,
       (SELECT count(*) FROM issues WHERE sprint = s.sprint) AS tickets,
       (SELECT count(DISTINCT incident_id) FROM incidents WHERE sprint = s.sprint) AS incidents
FROM sprints s
