"""Structured Streaming jobs that incrementally update the batch jobs' results.

Late data is never dropped, and results do not depend on batch boundaries or arrival order. A job
restarted on the same directory resumes without losing or duplicating rows.
"""
