"""Structured Streaming jobs that incrementally update tables as RFQs, jobs and orders arrive.

Each ``start_*`` function takes normalized streams and an output folder, which also holds the
stream's checkpoint. Restarting with the same folder resumes from that checkpoint. No job uses a
watermark: the feeds have unbounded lateness, and late rows must still be processed.
"""
