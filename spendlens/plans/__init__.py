"""Runnable jobs: each reads a folder of stored tables and returns a DataFrame.

Every function here takes ``(spark, folder)`` plus keyword parameters with the
documented defaults, so it can run from a scheduler or a notebook unchanged.
"""

DEFAULT_AS_OF = "2024-12-15 12:00:00"
