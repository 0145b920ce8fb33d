"""adfunnel: Spark jobs for a day-partitioned advertising-funnel session log.

The log holds one row per stage event of an ad-delivery session (target customer,
bid, exposure, click, landing-page arrival, registration). The library splits it
into four subject tables, flattens the JSON payload, derives age and gender from
national ID numbers, reloads any range of days without touching the others, and
computes the funnel, device, session and data-quality reports built on top.

Everything is expressed with DataFrame operations so Catalyst can prune columns,
push filters into the Parquet scan and pick the shuffle strategy.
"""

__version__ = "0.1.0"
