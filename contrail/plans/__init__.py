"""Jobs and reports that read the landed tables under a root folder.

Each public function takes ``(spark, root)``, where ``root`` holds the landed
tables as ``<table>.parquet``, and returns a DataFrame.  Jobs that write
tables put them in a fresh run folder under the session's shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
