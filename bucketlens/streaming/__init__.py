"""Structured Streaming jobs that incrementally update stored tables as log files arrive.

Rows can arrive days late and must still be counted, so no job uses a watermark. Counts are held in Spark's keyed
state, which ``stream_archive`` stores on disk. A micro-batch shuffles and writes only the rows it changes, so the
cost of a late row does not depend on that day's data volume.

Each job stores its checkpoint and tables under one output directory. Restarting with the same directory
resumes the job without losing or duplicating rows.
"""
