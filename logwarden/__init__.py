"""logwarden: security log analytics as Spark DataFrame jobs.

Raw web-server, SSH and Windows security log lines become typed event tables;
events are counted in tumbling time buckets, scored for anomalies (z-score,
interquartile fences, isolation forest) and checked by threshold rules
(brute-force logins, port scans, HTTP error spikes, address surges). Findings
become de-duplicated, numbered, severity-ranked alerts written as JSON Lines,
CSV and a plain-text digest.

Modules:

- ``sources``: line tables, cleaning, the three line grammars, source catalog,
  event stores.
- ``functions``: column expressions shared by the jobs.
- ``operators``: time-series counts, statistics, detectors, rules, alerts,
  reports.
- ``plans``: end-to-end jobs that compose the operators.
- ``streaming``: Structured Streaming forms of ingest, counts, rules and dedup.
- ``jobs``: one ``(spark, tables_dir, ...)`` entry point per job.
"""

__version__ = "0.1.0"
