"""Tables updated incrementally by Structured Streaming as files arrive.

No watermarks are used because corrections can arrive months late and must not be dropped. Writes are
idempotent: each micro-batch uses its batch id as the table version, so a batch replayed after a restart
overwrites its earlier output instead of being double-counted.
"""
