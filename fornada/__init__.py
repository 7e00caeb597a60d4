"""Fornada: a sales data mart and OLAP library on PySpark.

Integrates relational, document and point-of-sale CSV sources into one star schema, with support
for reports, slices, roll-ups and pivots. See README.md for an overview.
"""

__version__ = "0.1.0"
