"""Named queries over a landing directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output also accept an ``output_dir``, which defaults to a new directory under the
session's checkpoint directory.
"""
