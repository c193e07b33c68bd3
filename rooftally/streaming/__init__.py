"""Structured Streaming jobs that incrementally update stored tables as extracts land.

Records can arrive months late and must still be counted, so no job uses a watermark or drops late data. Each
job stores its checkpoint and tables in one directory, and resumes when rerun with that directory.
"""
