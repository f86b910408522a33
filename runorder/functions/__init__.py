"""Column expressions shared by the operators: instants, request URLs, labels."""
