"""Domain-agnostic DataFrame operators for warehouse loading."""
