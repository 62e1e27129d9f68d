"""Opinion tracking over forum posts, built on Spark DataFrames.

The package ingests a landed post topic, attaches label-model and sentiment-model
output, extracts names and content words, computes event-time sliding windows
(a one-day mean advancing every minute, one-hour counts advancing every five
minutes), stores the results as time-series tables and answers the trend and
top-term questions a dashboard asks.

Layout:

* ``functions``: column expressions (text, JSON, labels, time).
* ``sources``: table loading, keyed JSON messages, time-series points.
* ``operators``: ``DataFrame -> DataFrame`` steps shared by batch and streaming.
* ``plans``: end-to-end jobs over a folder of tables, one function per question.
* ``streaming``: the same jobs as Structured Streaming queries.
"""

__all__ = ["session"]
