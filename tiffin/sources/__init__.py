"""Source system landing tables, and readers for databases, exports and paginated APIs."""
