"""Sketch sizes, chosen so that each estimate has a known error regardless of input size."""

# 2^13 registers estimate a distinct count with a standard error of about 1%.
DISTINCT_SKETCH_BITS = 13
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Bounds the error of a frequency estimate at 0.04% of the total row count.
FREQUENCY_COUNTERS = 10_000
