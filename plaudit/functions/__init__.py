"""Column expressions shared by the jobs: rounding, tokenisation, templates and strict JSON parsing."""
