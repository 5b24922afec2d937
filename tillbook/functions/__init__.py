"""Column expressions shared by the operators. All run in the JVM and return null for invalid input."""
