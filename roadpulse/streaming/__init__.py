"""Structured Streaming jobs built from the batch operators.

Stateless steps (decoding, joins to static dimensions, board matching) reuse
the batch operators. State -- each vehicle's last tick, the anomalies of each
link -- lives in tables of hash buckets (``state.KeyedState``): a micro-batch
rewrites only the buckets that it touches, and a vehicle or link with a large
share of the messages never lands in a single task. Outputs are written per
micro-batch under the batch id, replacing any partial write, so a restarted
query neither loses nor repeats a batch.
"""
