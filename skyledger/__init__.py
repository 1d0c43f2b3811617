"""skyledger: a Spark warehouse that compares daily weather with public-holiday calendars.

The library turns landed weather and holiday feeds into bronze tables, cleans them into silver,
builds a star schema with reporting marts in gold, and computes holiday-versus-regular-day
comparisons, trends, rankings and data-quality reports. Every step is a DataFrame function, so
Catalyst plans the whole job and the work scales with the cluster.
"""

__version__ = "0.1.0"
