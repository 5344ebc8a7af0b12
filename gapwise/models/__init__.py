"""Models of session behaviour.

Spark aggregates all rows into counts over a bounded grid of feature values. The model is fitted to
those weighted cells and then applied in Spark. Fitting therefore takes one pass over the data,
regardless of the number of iterations and restarts.
"""
