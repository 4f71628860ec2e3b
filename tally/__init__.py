"""tally: batch and streaming analytics for word-segmented text, integer text
files, hourly sensor readings and integer k-means over daily profiles.

Every operator is a function from DataFrame to DataFrame built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the scan and
plans partial aggregation. The packages are:

- ``tally.functions``: column expressions (tokens, integer tokens, cells,
  vector distances, text layouts).
- ``tally.sources``: table loading, text readers and writers, work folders.
- ``tally.operators``: the data operators (text, integers, readings,
  clustering, reports, sketches).
- ``tally.plans``: complete jobs that read the tables of a folder and return
  their result.
- ``tally.streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
