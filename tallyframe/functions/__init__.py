"""Column expressions for text, numbers, dates, calendars, ages, CSV and JSON."""
