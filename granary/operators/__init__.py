"""Domain-independent DataFrame transformations that compose with ``df.transform``.

Spark tables have no row order, so order-dependent operators take the ordering columns as an
argument. Every operator is designed for skewed data, where one key may hold a large share of the rows.
"""
