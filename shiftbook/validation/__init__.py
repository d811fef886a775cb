"""The nine validation rules for staged rows, error logging, and rejected-row analysis and repair."""
