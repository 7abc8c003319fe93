"""quoteflow: daily equity-market analytics on Spark DataFrames.

The package lands dated snapshots of quotes, index bars and valuation
history, cleans them, ranks securities, measures market breadth, index
statistics and yearly price/earnings figures, and turns the results into
daily Markdown reports.  Every operator is a function from DataFrames to
DataFrames; only :mod:`quoteflow.sources` touches storage.

Layout:

* ``functions``  column expressions (number parsing, exact means, dates, text)
* ``sources``    readers and writers (landed tables, CSV landings, exports)
* ``operators``  DataFrame operators (landing, cleaning, metrics, rankings,
  history merges, report text)
* ``plans``      whole jobs over a warehouse folder, one function per job
* ``streaming``  Structured Streaming forms of the landing and summary jobs
"""

__version__ = "0.1.0"
