"""Column expressions shared by the jobs: ticket rules, strict timestamps, canonical JSON."""
