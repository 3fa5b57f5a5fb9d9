"""The named jobs. Each public job is a function of ``(spark, root)``, where
``root`` is the folder holding the feed tables as ``<name>.parquet``."""
