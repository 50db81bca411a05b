"""Structured Streaming jobs.

Each job processes all available data in its feeds and then stops, so it can run on any schedule.
Progress is checkpointed in the job's output folder, and the next run resumes from the checkpoint
without losing or duplicating output.
"""
