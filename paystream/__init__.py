"""Card-payment analytics on Spark: land, validate, de-duplicate and aggregate payment events.

Subpackages:
    sources    topic and table readers, idempotent sinks
    functions  column expressions: payload parsing, validation rules, time buckets, encoders
    operators  DataFrame -> DataFrame building blocks
    plans      the layers wired together, and one job per report
    streaming  Structured Streaming jobs over the same operators
"""

__version__ = "0.1.0"
