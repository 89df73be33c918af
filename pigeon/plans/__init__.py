"""Ready-made queries over the tables of one folder.

Every query here is a function ``(spark, folder, **parameters) -> DataFrame``
that reads the tables it needs from ``folder`` and returns a lazy result.
"""
