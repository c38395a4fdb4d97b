"""flowsight: network-flow analytics on Spark.

Batch reports over flow records, handling of the flow topic, a stream
monitor with idempotent result tables, and a tunnel classifier trained,
saved and applied with Spark ML.  See the README for the job list.
"""

__version__ = "0.1.0"
