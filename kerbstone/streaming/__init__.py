"""Structured Streaming jobs that update tables incrementally as files arrive.

Files can arrive months late and rows can be duplicated, so no watermarks are used. Every job is idempotent and
order-independent: neither a replayed batch nor the arrival order affects its result.

Each job has two entry points. A `StreamJob` takes streaming DataFrames and runs with any trigger. A function
`(spark, source, target)` backfills that job by replaying stored tables through it.
"""
