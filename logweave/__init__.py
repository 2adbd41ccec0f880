"""logweave: stream-processing patterns for keyed topic logs, built on Spark.

Every pattern is a plain function from DataFrames to a DataFrame, so Catalyst
sees the whole plan. The same functions serve batch tables and, where the plan
differs, Structured Streaming sources.

Packages:

* ``functions`` -- column expressions (regex routing, header lookup, JSON
  probing, Murmur2 placement, strict integer parsing).
* ``sources``   -- reading topic logs, replicated tables, formats and sinks.
* ``operators`` -- keyed and windowed operators: prefix scans, as-of lookups,
  interval joins, collections, timed buffers, profiles and sketches.
* ``plans``     -- end-to-end jobs over topic tables, one function per job.
* ``streaming`` -- the continuous forms of the jobs, with checkpointed state.
"""

__version__ = "0.1.0"
