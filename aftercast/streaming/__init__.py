"""Streaming loads and aggregations that handle late, duplicate and out-of-order records.

Each ``start_*`` function takes a streaming DataFrame and incrementally updates tables in a store.
No watermarks are used, so restatements are applied no matter how old their month is.
"""
