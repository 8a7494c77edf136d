"""Streaming forms of the jobs: ``readStream`` in, watermarks and keyed state, ``writeStream`` out.

Built-in operators (windowed aggregates with watermarks, stream-stream joins) cover the
window and join jobs. Per-row emission, per-key lists and timers use ``transformWithStateInPandas``
with the RocksDB state store, checkpointed under the folder the cluster names in
``spark.checkpoint.dir``.
"""
