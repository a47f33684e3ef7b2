"""Whole jobs: each function takes ``(spark, root)``, reads the exports under ``root`` and
returns the job's result DataFrame.  Jobs that record state also write their outputs
(violations, payloads, next snapshots) under the session's shared output folder.
"""
