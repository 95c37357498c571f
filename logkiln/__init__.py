"""logkiln: access-log analytics as Spark DataFrame jobs.

Raw web-server lines in the combined log format are parsed into a typed request
table (with a reason for every rejected line), counted, ranked, rolled up and
reported. Every operator takes and returns DataFrames built from Spark's own
functions, so Catalyst plans them and they scale with the cluster.

Layout:

- ``functions``  column expressions (tokenising, IP canonicalisation, log times, RFC 3339 text)
- ``sources``    readers and writers (log tables, text logs, input size, JSON and text sinks)
- ``operators``  DataFrame-to-DataFrame building blocks (parse, hit tables, top-N, sketches, ...)
- ``plans``      table-level jobs that read a folder of tables and return a result
- ``streaming``  Structured Streaming versions of the ingest and counting jobs
"""

__version__ = "0.1.0"
