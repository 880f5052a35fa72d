"""Column expressions shared by the operators: exact money arithmetic,
number-text parsing, time helpers, display formatting and id assignment."""
