"""Planar spatial analytics on Spark DataFrames.

Points are ``x, y`` double columns and rectangles are ``xmin, ymin, xmax, ymax``
double columns. Operators take DataFrames and return DataFrames; the heavy work
(grid joins, aggregations, connected components) runs as ordinary Spark plans,
with Arrow-batched pandas kernels only for the hull and pair searches.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
