"""Column expressions shared by the operators: whitespace, line parsing, domains, time."""
