"""Table-level steps that the reports compose."""
