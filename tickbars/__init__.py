"""tickbars: market-tick bars and brokerage account jobs on Apache Spark.

Trade ticks arrive as headerless CSV file lines, as a JSON message log and as
captured socket frames. The library validates them, routes them by instrument
and turns them into exact-decimal open/high/low/close/volume bars, with the same
DataFrame code in batch and in Structured Streaming. It also builds account
documents from users, stock lots and cash balances and settles deposits, buys
and sells from a request log in bulk.

Modules:
    functions  -- Column expressions (field splitting, parsing, ids, JSON, text)
    sources    -- table, file and topic-log readers and writers
    operators  -- DataFrame -> DataFrame transformations
    plans      -- end-to-end jobs taking (spark, folder)
    streaming  -- Structured Streaming versions of the bar and routing jobs
"""

__version__ = "0.1.0"
