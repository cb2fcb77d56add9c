"""Credit-risk features, boosted-tree scoring and ranking metrics on PySpark."""

__version__ = "0.2.0"
