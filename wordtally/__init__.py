"""wordtally: exact word-frequency counting and corpus analytics on Spark.

Subpackages:

* ``functions``: Column expressions (tokenizers, line splitting, buckets,
  shards, record parsing).
* ``sources``: reading tables, text folders and the current corpus; writing
  sorted and partitioned count files and reports.
* ``operators``: DataFrame-to-DataFrame operators (counts, statistics,
  rankings, n-grams, sketches, run-output checks, learning).
* ``plans``: runnable queries and jobs over a folder of input tables.
* ``streaming``: Structured Streaming jobs over a message stream.
"""

__version__ = "0.1.0"
