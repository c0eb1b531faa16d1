"""Table builders, loads, analytics and reports composed from the operators."""
