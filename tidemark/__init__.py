"""tidemark: market-stream analytics on Spark DataFrames and Structured Streaming.

The library turns a stored log of exchange messages (a price topic and a
product-status topic) into typed tables, tracks the latest status of every
product, enriches trades with it, keeps a trailing window of enriched trades
and emits per-quote-currency summaries.  The same DataFrame operators serve a
batch backfill over the whole log and a streaming job over new files.
"""

__all__ = ["schemas"]
