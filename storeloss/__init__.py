"""Inventory-loss analytics for store visit records, on Spark.

``plans`` holds the runnable jobs. They are composed from ``sources`` (reading and writing),
``functions`` (column expressions), ``operators`` (DataFrame transformations), ``models``
(per-segment regression) and ``streaming``.
"""

__version__ = "0.1.0"
