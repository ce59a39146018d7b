"""License scanning: detect notices and license texts by patience alignment against templates."""
