"""Jobs built from the operators: cleaning stages, reports, checks and refresh runs."""
