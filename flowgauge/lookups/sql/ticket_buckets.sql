SELECT issue_key, is_priority,
       if(is_priority = 'Yes', 'Priority projects', 'Non-priority') AS bucket
FROM {{priority_crosswalk}}
