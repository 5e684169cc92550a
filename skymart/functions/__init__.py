"""Column expressions shared by the operators: UTC calendar, geography, state decoding."""
