"""skyboard: flight-information boards built as Spark jobs.

Feed snapshots of many airports are flattened, cleaned, joined to airline,
airport and boarding data, routed to customs halls and published as
time-ordered boards, in batch or with Structured Streaming.
"""
