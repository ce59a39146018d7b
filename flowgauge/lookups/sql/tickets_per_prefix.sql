SELECT project_key, count(*) AS tickets FROM {{key_prefixes}} GROUP BY project_key
