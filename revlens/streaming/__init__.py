"""Streaming and incremental loads built on Structured Streaming.

Sources are read with ``readStream`` and a declared schema; every query keeps
a checkpoint so a restart resumes where it stopped, and every micro-batch
writes its output under its own batch id so a replayed batch overwrites
itself instead of adding rows twice.
"""
