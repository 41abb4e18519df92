"""Column expressions shared by scans, exports and reports."""
