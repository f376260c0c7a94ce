"""spindle: batch and streaming analytics on text, documents, votes, sets and graphs, built on Spark.

Every operator is a function from DataFrames to a DataFrame, written with Spark's built-in
expressions so that Catalyst plans it and whole-stage code generation runs it.

- ``spindle.sources``: table loaders, text-format readers, report writers and quarantine sinks.
- ``spindle.functions``: reusable column expressions (tokenizers, Jaccard similarity, rounding).
- ``spindle.operators``: the analytics themselves, grouped by domain.
- ``spindle.plans``: jobs that bind operators to named tables in a folder.
- ``spindle.streaming``: incremental versions of the jobs over Structured Streaming.
"""

__version__ = "0.1.0"
