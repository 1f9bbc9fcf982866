"""Column expressions shared by the operators (binary, text, time, JSON)."""
