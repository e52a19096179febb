"""Structured Streaming jobs over log files as they land.

Relays deliver each daily log file as a Parquet file of ``file_name, line_no,
value`` rows into a landing folder; files are picked up in arrival
(modification-time) order.  Every micro-batch is processed by
``foreachBatch`` handlers that

* drop deliveries of file names already ingested (a file ledger),
* write their outputs under ``batch_id=<n>`` folders, overwriting on replay,
* derive maintained tables as versions ``v=<n>`` from version ``n - 1``.

A batch replayed after a crash reads only state older than itself and so
rewrites exactly what it wrote before: nothing is lost or counted twice across
stops and restarts.
"""
