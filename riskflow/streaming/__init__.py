"""The rules and dashboard reports as Structured Streaming queries.

Stateless rules reuse the batch functions unchanged on streaming DataFrames.
The three rules that remember something of each user (takeover, impossible
travel, account emptying) judge each micro-batch with the batch operators and
with what earlier ones saved beside the checkpoint, see ``user_state``.
"""
