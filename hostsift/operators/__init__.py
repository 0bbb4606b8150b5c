"""Table-level operators of the compiler, each a DataFrame-to-DataFrame function."""
