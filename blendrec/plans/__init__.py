"""Named queries and jobs over a folder of the review site's tables.

Every query is a function of ``(spark, data_dir)`` that reads the tables it
needs from ``data_dir`` and returns a DataFrame without collecting it.
"""
