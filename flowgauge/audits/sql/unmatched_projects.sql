SELECT * FROM {{tickets_per_prefix}} ANTI JOIN projects USING (project_key)
