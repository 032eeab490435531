"""Structured Streaming jobs: the change feed, token counts and pair scoring.

Each job reads a folder (or glob) of Parquet files as a stream, keeps its
progress and state in a checkpoint folder, and runs with an
``availableNow`` trigger by default, so it processes what has arrived and
stops; running it again resumes where it stopped, without loss or double
counting.
"""
