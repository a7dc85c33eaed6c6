"""Incremental jobs on Structured Streaming.

Every job here uses `foreachBatch`: a micro-batch writes its results into a
new attempt folder under a folder named after its batch id, and readers take
the latest finished attempt of each batch, so a batch replayed after a
failure is neither lost nor counted twice and no file is deleted.  Views over
these append-only stores give the current result.
"""
