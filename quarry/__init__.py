"""quarry: Spark-native batch and streaming jobs for text, game and activity events, and tabular models.

The package is a set of plain functions from DataFrame to DataFrame:

- ``sources``    readers and writers: text, CSV, JSON, catalog tables, topics, file streams
- ``functions``  column-level helpers: tokenizers, formatters, UTF-8 decoding, numeric casts, hashing
- ``operators``  row-set operators: parsers, filters, aggregates, event-time windows, count triggers,
                 the training-table service and the model operators
- ``streaming``  Structured Streaming forms of the stateful operators and the streaming jobs
- ``plans``      whole jobs over a folder of input tables, one function per job
"""

__all__ = ["session"]
