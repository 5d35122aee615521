"""Long-running forms of the pipelines.

Two patterns are used:

- Native Structured Streaming (watermarks, windowed aggregation in append
  mode, deduplication within the watermark) where Spark's stateful operators
  express the job directly.
- Staged jobs, for pipelines that join and re-aggregate updating results
  (which streaming operators cannot retract): each micro-batch is appended
  to a staging table, the event-time watermark is tracked, and the batch
  definition is re-run only over the time band whose results became final.
  Every write is keyed by the micro-batch id, so a replay after a restart
  overwrites instead of repeating.
"""
