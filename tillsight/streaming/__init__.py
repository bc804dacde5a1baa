"""Structured Streaming queries that incrementally update stored tables.

Each ``follow_*`` function starts and returns a streaming query. With a trigger ``interval`` such as
``ONE_MINUTE`` it keeps running; without one it processes all available data and stops.
Each ``stream_*`` job backfills the same table by replaying stored rows through that query.

Rows can arrive weeks late and must still be included, so no query sets a watermark. Per-row state
is kept in stored tables rather than in the state store.
"""
