"""Structured Streaming jobs that update tables incrementally.

Records can arrive up to a year late and must still be processed, so no stream uses a watermark.
Each stream stores its checkpoint and tables under one output directory. When restarted with the
same directory, it resumes from the checkpoint with exactly-once semantics.

Each job function processes all available input and returns the output table. To keep a stream
running, call the underlying ``start_...`` function with a trigger interval such as
``every="1 minute"``.
"""
