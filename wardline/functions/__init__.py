"""Column expressions shared by the reports: dates, codes, counts and JSON text."""
