"""Data quality: validation rules for the loaded tables and violation reports for raw extracts."""
