"""hourwise: hourly weather and incident analytics on Spark.

The package turns raw weather-API replies and police incident reports into
bronze, silver and gold tables, joins every incident to the weather observed
at its place in its hour, and offers the analyses, streams and maintenance
jobs that run on top of those layers.  Everything is expressed with the
DataFrame API so Catalyst plans it and the work stays on the executors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
