"""Structured Streaming jobs that incrementally update tables as feed files arrive.

No job uses a watermark, so late data is never dropped and results do not depend on arrival order.
"""
