"""trackflow: vehicle-tracker telemetry on Spark DataFrames and Structured Streaming.

The library decodes JSON readings from a Kafka-shaped message log, archives them
to partitioned Parquet with the offset range of their micro-batch, counts newly
connected devices per protocol with idle timeouts, keeps an expiring totals
table, and answers the operational and analytic questions a fleet data team
asks of that data.

Layout:
    sources/    readers for the message log, archive, commits and trace files
    functions/  column expressions (decoding, encoding, batch clocks, ids)
    operators/  DataFrame -> DataFrame building blocks (presence, lineage, ...)
    sinks/      writers (archive, totals, quarantine, compaction)
    streaming/  Structured Streaming jobs built from the same operators
    plans/      the named queries, each a function of (spark, data_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
