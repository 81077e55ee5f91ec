"""freightlens: freight cost reporting and checks as Spark DataFrame jobs.

``freightlens.jobs.JOBS`` names every job; each is a function
``(spark, folder) -> DataFrame`` over the Parquet tables in ``folder``.
"""
