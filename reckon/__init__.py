"""reckon: reconcile tracked purchase events against an order ledger on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``reckon.operators``),
column expressions (``reckon.functions``), readers and writers (``reckon.sources``),
end-to-end batch jobs (``reckon.plans``) and Structured Streaming jobs
(``reckon.streaming``).  Everything runs as built-in Spark SQL expressions so
Catalyst can prune columns, push filters into the Parquet scan and keep the
work inside whole-stage code generation.
"""

__version__ = "0.1.0"
