"""Structured Streaming jobs that incrementally update tables as data arrives.

Data can arrive days late and some source clocks are off by years, so no job uses a watermark. Late rows are never
dropped, and results do not depend on batch boundaries or arrival order. Spark's state store is not used. All state is
persisted in tables, and each micro-batch accesses only the hours it has data for.
"""
