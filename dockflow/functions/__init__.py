"""Column expressions shared by the operators: ids, times, calendar and math."""
