"""Whole jobs over a warehouse folder.

Every function here takes ``(spark, data_dir, ...)`` where ``data_dir`` holds
the landed tables (see :mod:`quoteflow.sources.tables`), and returns a
DataFrame.  Jobs that write (landing, exports, reports) take their
destination as an argument and default to a new folder under the session's
shared checkpoint folder; they return what they wrote, read back.
"""
