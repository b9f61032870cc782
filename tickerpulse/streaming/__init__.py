"""Structured Streaming jobs over landed files.

State lives in the streaming checkpoint (progress) and in per-batch delta tables written by
`foreachBatch`, one folder per batch id, so a replayed batch overwrites its own output instead of
adding to it. Each batch reads only the deltas of earlier batches.
"""
