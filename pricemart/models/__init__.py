"""Statistical models of the current prices.

Spark aggregates rows into fixed-size sums or counts; single-node solvers use only those aggregates.
"""
