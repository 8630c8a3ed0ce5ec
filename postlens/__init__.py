"""postlens: short-post text analytics on Spark.

The library turns a feed of JSON messages about short posts into word totals,
spelling corrections, flagged-term hits and dashboard reports. Every operator
is a DataFrame-to-DataFrame function built from Spark's own expressions, so the
same code serves batch jobs over stored tables and Structured Streaming.

Subpackages:

- ``functions``: column expressions (tokenizing, emoji and accent removal,
  JSON field access, tag matching, deletion keys for edit-distance search).
- ``sources``: readers and writers for the feed, the word lists and the
  stored result tables.
- ``operators``: the data operators (parsing, tokenizing, fuzzy joins,
  aggregates, top-k reports, sketches).
- ``plans``: ready-made jobs that read a folder of tables and answer one
  report each.
- ``streaming``: the long-running feed processor and its stateful counters.
"""

__version__ = "0.1.0"
