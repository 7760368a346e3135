"""Domain plans: the silver tables, the gold star schema, reports, quality suite and layer jobs."""
