"""Column expressions: times, nested fields and business rules."""
