"""Ready-to-run jobs.  Each takes a SparkSession and the folder holding the tables
(``post_events``, ``post_snapshot``, ``post_tag_snapshot``, ``projection_checkpoint``
as ``<name>.parquet``) and returns a DataFrame.  Jobs that write tables put them in
a fresh folder under the session's checkpoint directory and return what they
read back.
"""
