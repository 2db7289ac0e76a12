"""Column expressions shared by the operators: time windows, status classes,
geolocation placeholders and rule predicates."""
