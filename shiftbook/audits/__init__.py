"""Data quality audits for issues in the stored tables that validation rules do not catch."""
