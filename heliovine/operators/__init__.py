"""Domain-independent DataFrame operators: joins, row numbering, search and model fitting."""
