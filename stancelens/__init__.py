"""Stance and sentiment analytics for discussion-forum comments, built on Spark.

The package ingests comments, thread submissions and hand-made stance
annotations, normalises comment text into punctuation-aware n-grams with
native Spark expressions, trains one logistic-regression classifier per
stance tag with MLlib, scores a whole corpus in one pass and reports the
shares of positive and negative comments by day, region, thread and vote
score as ordinary DataFrames.

Subpackages:

* ``functions`` -- Column -> Column builders (text normaliser, id and label
  expressions, calendar days).
* ``operators`` -- DataFrame -> DataFrame operators (ingest filters, joins,
  features, classifiers, reports, data-quality checks, reply trees).
* ``sources`` -- readers with declared schemas, restartable stage storage and
  report sinks.
* ``plans`` -- whole jobs composed from the operators (training, scoring,
  resumable end-to-end runs, the report suite) and one entry function per
  named query.
* ``streaming`` -- the same ingest, scoring and report logic over Structured
  Streaming sources with checkpointed, exactly-once sinks.
"""

__version__ = "0.1.0"
