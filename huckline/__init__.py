"""huckline: play-by-play analytics for professional ultimate on Spark.

Game documents hold two independently recorded team logs. The library merges
them into one timeline of points, possessions and throws, derives fact tables,
box scores, warehouse marts and serving tables, and checks data quality. Every
operator is a DataFrame transformation over all games at once.
"""

__all__ = ["session"]
