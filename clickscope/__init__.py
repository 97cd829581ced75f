"""clickscope: clickstream and site-search analytics on Spark.

Page views of a shopping site are stored in a day-partitioned event table
(``tracking``). The package reads that table and its companions (the delivery
feed, the search-history and keyword tables, merchants' product lists), tags
events with search terms, search phrases and product ids, and answers daily
reporting questions: searches per term, hits per address or URL, a visitor's
activity, clicks on a merchant's products, sessions, funnels and audits.

Layout:

* ``functions`` - column expressions (URL parsing, the 32-bit string hash,
  local calendar keys). Built-in Spark expressions only, so they stay inside
  whole-stage code generation.
* ``sources`` - readers with declared schemas and the sinks (report files,
  table versions, JDBC).
* ``operators`` - reusable DataFrame-to-DataFrame steps (filters, tagging,
  top-k with ties, as-of lookup, id assignment, connected components, keyed
  upsert).
* ``plans`` - the named jobs. Each takes a SparkSession and the folder that
  holds the tables and returns a lazy DataFrame.
* ``streaming`` - Structured Streaming versions of ingest, upsert and the
  running counts, with checkpointed, exactly-once sinks.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
