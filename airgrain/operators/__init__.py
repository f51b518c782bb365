"""DataFrame operators: reshaping, filters, relational helpers, checks and reports."""
