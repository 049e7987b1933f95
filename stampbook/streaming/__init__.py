"""Structured Streaming jobs that consume the sources and maintain tables in the ``live`` schema.

Rows can arrive weeks late and more than once, but each must be counted exactly once. Jobs therefore set no
watermark, and late data updates the stored result.

Without a watermark Spark never evicts state, so state is keyed only by user or card, never by event. Jobs that need
to deduplicate events look them up in a table instead, reading only the event's day.
"""
