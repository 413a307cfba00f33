"""Streaming jobs for the feeds. Each job starts and returns a query; rerun it with the same checkpoint to resume.

No job uses a watermark, because redeliveries and corrections can arrive weeks late and must not be dropped.
"""
