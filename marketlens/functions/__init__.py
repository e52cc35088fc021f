"""Column expressions shared by the operators: text, parsing, calendars, statistics."""
