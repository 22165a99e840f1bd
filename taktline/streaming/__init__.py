"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Late data is never dropped, so no job uses a watermark. Each job checkpoints its offsets in
``<output>/checkpoint`` and, when restarted with the same ``output``, resumes without losing or duplicating
rows. With an ``interval`` a job runs indefinitely; otherwise it processes the available data and stops.
"""
