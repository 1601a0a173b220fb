"""Reports, checks and pipelines built from the operators.

Each module exposes pure ``DataFrame -> DataFrame`` builders plus job
functions ``job(spark, folder)`` that read the plant tables under ``folder``
and return the job's result as a DataFrame.
"""
