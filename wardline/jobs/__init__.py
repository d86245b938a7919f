"""Runnable jobs: each reads the site's tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters.  Jobs without an
``as_of`` report on today at the site, or on the day that the environment variable
``WARDLINE_REPORT_DAY`` names, for example to run a missed day again.
"""

# No fixed report day: see ``wardline.functions.dates.to_pydate``.
AS_OF = None
