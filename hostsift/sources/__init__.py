"""Readers for the compiler's inputs: tables, allowlist, catalogs, observation files, fetches."""
