"""Tables that are updated incrementally instead of being fully rebuilt.

Every merge is idempotent: redelivering a batch, or retrying it after a failure, gives the same result.
"""
