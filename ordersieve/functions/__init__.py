"""Column-level building blocks: JSON field typing, ISO time, money, labels."""
