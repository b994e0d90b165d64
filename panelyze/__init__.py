"""panelyze: indicator-panel analytics on Apache Spark.

An indicator panel is a long table with one value per reporting area, indicator
and period, as it lands from a statistics service. The package turns such a
panel, or the raw REST answers it came from, into the usual analyses:
period-over-period growth, shock impact and recovery against a baseline,
polarity-aware rankings with 0-100 scores, data-quality reports, and JSON/CSV
exports. Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans it and the work spreads over the
cluster.
"""

__version__ = "0.1.0"
