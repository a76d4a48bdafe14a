"""Structured Streaming jobs over arriving chart deliveries and chart rows.

Every job writes through ``foreachBatch`` into folders keyed by the batch id
(``<table>/batch_id=<n>``), overwriting that folder: a batch replayed after a
failure rewrites the same rows, so each batch lands exactly once.  Progress
and operator state live in the checkpoint folder, so a stopped job restarts
where it left off.
"""
