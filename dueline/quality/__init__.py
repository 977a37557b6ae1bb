"""Data quality checks on export contents, rows dropped per layer, and their impact on reports."""
