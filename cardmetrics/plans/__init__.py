"""Named jobs: each reads the reports from a folder and returns one result DataFrame.

Every job takes ``(spark, data_dir)`` plus optional parameters with documented
defaults. Jobs that publish tables write them under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""
