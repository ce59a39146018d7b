"""Common ad hoc queries over a folder of landed tables, also usable as templates."""
