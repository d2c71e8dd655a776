"""Column expressions and column roles used across the operators."""
