"""slotwise: building-sensor reporting on Spark.

Raw gateway readings and a channel catalogue go in; typed readings, dense
15-minute and hourly room reports, quality audits, analytics and streaming
upserts come out. Every step is a DataFrame -> DataFrame function built from
Spark's own expressions, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
