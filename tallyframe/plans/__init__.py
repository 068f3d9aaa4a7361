"""Query planning: filters, groups, calculations and the query that executes them."""
