"""Table builders, reports, checks and analytics composed from the operators."""
