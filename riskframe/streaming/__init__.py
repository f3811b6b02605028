"""Structured Streaming jobs.

Each job reads a table's files incrementally and stores its results and checkpoint in one output folder. A call
processes all available files and returns the stored result. Calling it again with the same output folder resumes from
the checkpoint, even after a failure, without losing or duplicating rows.

No watermarks are used: a record may arrive arbitrarily late relative to the rest of its case and must still be included.
"""
