"""Streaming jobs and incremental loads that update tables as new data arrives.

Corrections can arrive months late and must still be applied, so no job uses an event-time watermark.
"""
