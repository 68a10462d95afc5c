"""fareline: Spark jobs for metered taxi trip records.

The library cleans raw monthly trip files against declarative quality rules,
builds KPI tables by time, zone and payment type, derives chart-ready views
(Pareto, pivots, distributions), flags unusual hours with seasonal z-scores,
and forecasts daily demand for one or many series at once.

Everything is a plain ``DataFrame -> DataFrame`` function, so stages compose
and Catalyst sees one logical plan per job.  ``fareline.plans`` holds the
ready-made jobs that read the raw tables from a folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
