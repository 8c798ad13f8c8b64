"""Spark ML models trained on edit history."""

# Spark's solvers require an iteration limit. This one is large enough that training stops only on convergence.
UNBOUNDED_MAX_ITER = 2**31 - 1
