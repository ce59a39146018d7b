SELECT * EXCLUDE (row_no) FROM {{squad_summary}}
