"""Column expressions used by the operators: clock times, labels, day rules."""
