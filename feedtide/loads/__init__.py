"""Incremental loads into persistent tables.

Each store has a ``load(df, batch_id)`` method. Either call it from a scheduler with sequential batch ids
starting at 0, or pass it to a stream's ``foreachBatch``; don't mix the two on one store. Loads are
idempotent, so a completed or partial batch is always safe to retry.
"""
