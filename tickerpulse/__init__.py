"""tickerpulse: message-board activity and daily stock bars turned into model-ready tables, on Spark.

Layout:
  functions/  Column expressions (bar arithmetic, code parsing, ramp scores, split hashes, payload parsing).
  operators/  DataFrame -> DataFrame steps, one per unit of work.
  plans/      Compositions of operators into the features, labels, splits, loads and intakes.
  jobs/       Runnable jobs: read the tables under a root, run a plan, write the new tables.
  sources/    Fixed-schema table reads, landed-feed readers and table writers.
  streaming/  Structured Streaming versions of the message intake, the bar load and the daily activity.
"""

__version__ = "0.1.0"
