"""Structured Streaming versions of the incremental jobs.

Sources are the Parquet tables read as file streams: every new file in the
table folder is new input. Results go either to Spark's file sink, which is
exactly-once through its commit log, or to an upsert sink: each micro-batch
commits a new version of a table tagged with the batch id, so a batch that is
replayed after a restart finds its tag and changes nothing. Progress lives in
a checkpoint folder; a stopped job restarted with the same folders resumes
without losing or recounting rows.
"""
