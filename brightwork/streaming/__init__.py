"""Incremental and streaming variants of the batch jobs.

* :mod:`brightwork.streaming.summary_store` keeps a stored per-station
  summary that each day's newly loaded readings are merged into;
* :mod:`brightwork.streaming.running` maintains climate means and token
  counts with Structured Streaming, checkpointed so a restart neither loses
  nor recounts rows;
* :mod:`brightwork.streaming.scoring` scores checklists as they arrive.
"""
