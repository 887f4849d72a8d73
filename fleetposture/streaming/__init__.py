"""Streaming jobs that update their results as inventory data arrives.

Scans can arrive weeks late and loads are replayed, so no job sets a watermark: results depend only on which rows have
arrived, never on arrival order or batch boundaries. Every job resumes from its checkpoint after a restart.
"""
