"""Schema-agnostic DataFrame operators: profiling, encoding, history, imputation, sampling,
models, metrics and feature-subset search."""
