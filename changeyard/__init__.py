"""Keep warehouse tables current from document-database change events, on Spark.

- ``changeyard.jobs``: runnable jobs taking ``(spark, source_dir)``; start here.
- ``changeyard.plans.warehouse``: the classify -> settle -> compact plan.
- ``changeyard.operators``: DataFrame-to-DataFrame steps (decode, project,
  enrich, validate, compact, merge, capture, collection updates).
- ``changeyard.sinks``: versioned and append-once Parquet tables, the
  warehouse, the topic folder, a JDBC merge sink.
- ``changeyard.streaming``: ``foreachBatch`` functions for the streams.
- ``changeyard.sources``, ``changeyard.functions``, ``changeyard.schemas``,
  ``changeyard.session``: readers, column expressions, schemas, settings.
"""
