"""adtide: Spark jobs for hour-partitioned ad-serving logs and campaign reports.

The library attaches each video-view event to the video bid it came from
(``plans.enrich``), rolls report rows up per day with merged tag names
(``plans.rollup``), and publishes enriched lines as messages
(``plans.publish``).  Every transformation is a DataFrame -> DataFrame or
Column -> Column function built from Spark's own operators, so Catalyst
plans, prunes and partitions the work.
"""

__version__ = "0.1.0"
