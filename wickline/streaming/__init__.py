"""Structured Streaming jobs over the candle topic, requests, trades and result documents.

State that is bounded by a watermark, or limited to one row per symbol, is kept in Spark's state
store. State that must be retained indefinitely, such as previously seen candles, is kept in
tables, and each micro-batch reads only the time range it affects.
"""
