"""Data quality checks: declarative model rules, raw snapshot profiling, and pre-publication file validation."""
