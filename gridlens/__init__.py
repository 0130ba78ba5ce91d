"""gridlens: hourly electricity-load analytics on Spark.

Raw load, demand and weather deliveries become checked bronze tables; each
meter's readings become a regular hourly series with calendar, lag and rolling
features (silver); gradient-boosted forecasts are trained beside a seasonal
baseline; accuracy, forecast drivers and peak-stress risk are
published as gold tables and marts.  Every operator is a lazy
``DataFrame -> DataFrame`` function keyed by series, so one job serves any
number of meters.
"""

__version__ = "0.1.0"
