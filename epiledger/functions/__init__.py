"""Column expressions: cleaning, ages, labels, calendar weeks and rates."""
