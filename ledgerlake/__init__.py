"""ledgerlake: warehouse data work expressed as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- readers for tables, delimited/JSON files, shards, JDBC.
* ``sinks``     -- writers: files, partitions, versioned tables, snapshots.
* ``functions`` -- Column helpers (UTC time parts, tokens, hashes, codecs).
* ``operators`` -- reusable DataFrame -> DataFrame operators (dedupe, merge,
  change capture, history, sequences, sampling, quality checks).
* ``plans``     -- the domain jobs built from the operators.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
