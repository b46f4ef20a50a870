"""Plans: runnable jobs and reports over a folder of metering tables.

Each plan is a function ``(spark, tables, ...) -> DataFrame``; ``tables`` is a
folder holding the Parquet tables or a ``Tables`` (which can point at a
file-bucketed log table or a typed request table instead).

* ``billing``       the billing run: summary, rejects and events; strict checks
* ``billing_steps`` each intermediate relation of a run, for inspection
* ``backfill``      many periods in one pass; the idempotent ledger; comparisons
* ``incremental``   restartable run and incremental daily usage by arrival batch
* ``reports``       account, project, country, registry, ranking and mix reports
* ``traffic``       usage over time, burstable percentiles, sessions, anomalies
* ``files``         delivery health: lag, late lines, redeliveries, bad files
* ``graph``         registry domains linked by shared accounts or projects
* ``models``        forecasts, traffic clusters, learned anomaly flags
* ``duckdb_sql``    independent DuckDB statements of the deterministic plans
"""
