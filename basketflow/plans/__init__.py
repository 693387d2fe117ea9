"""Jobs and report entry points.

Each public function named after a report takes ``(spark, data_dir)``: it reads
the tables of ``data_dir``, runs the operators and returns a DataFrame.  Jobs
that write (loads, training, scoring, ingestion) keep their output below the
shared folder named by ``spark.checkpoint.dir`` and return what they wrote.
"""
