"""rivulet: batch and stream analytics as composable Spark DataFrame operators.

Subpackages:

* ``sources``   - table loading and decoding of raw message feeds and log lines
* ``functions`` - column expressions (tokenisers, hashes, codecs) and named SQL functions
* ``operators`` - reusable DataFrame -> DataFrame operators (scans, windows, joins,
                  state machines, iterative jobs)
* ``streaming`` - Structured Streaming jobs: replay, sinks, upserts, stateful streams
* ``plans``     - the ready-made analytic queries, each a function of (spark, data_root)
"""

__version__ = "0.1.0"
