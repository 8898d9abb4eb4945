"""Structured Streaming forms of ingest, bucket counts, rules, de-duplication and scoring.

Each line table is a stream of its own, so a table that lags never makes another one's lines late. Bucket jobs
close a bucket on the arrival clock, the newest ``received_at`` seen: no host's own clock can move it. All state
is kept as Parquet under the job's folder, one part per micro-batch, so a batch that is repeated after a stop
replaces its own output.
"""
