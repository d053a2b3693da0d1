"""Structured Streaming jobs over delivered raw listing files.

Deliveries land as files in a folder and are read with ``readStream`` and an
explicit schema, oldest file first. Every job keeps its progress in a
checkpoint under the cluster's checkpoint folder and writes through an
idempotent sink, so a restart after a stop loses and repeats nothing:

* state per listing (its latest line, its last price) is a table with one row
  per id. Each micro-batch merges its rows and writes the next version beside
  the current one; staging inserts only ids that it does not hold yet;
* counters are logged per delivered file, in a partition per micro-batch that
  a replay of the batch overwrites, and added up on reading. The same logs
  tell which files are done, so a file delivered again counts once. There is
  no watermark: a file counts however late it arrives.

No Python runs per row or per key: every step is a native Spark operator.
"""
