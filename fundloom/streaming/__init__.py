"""Structured Streaming jobs on the event feed.

Each module provides a function that turns an input stream into a checkpointed ``DataStreamWriter``,
which can be started with any trigger, and a ``stream_...`` job that replays historical data through
it. No job uses a watermark, because events can arrive months late and must all be counted.
"""
