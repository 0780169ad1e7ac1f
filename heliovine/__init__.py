"""PySpark analysis of wine reviews, their regions of origin and regional solar radiation."""

__version__ = "0.1.0"
