"""climatelake: school-climate survey and tract-vulnerability analytics on Spark.

The package is a library of DataFrame transforms (``functions``, ``operators``),
readers and writers at the edges (``sources``, ``sinks``), Structured Streaming jobs
(``streaming``) and end-to-end jobs over a folder of input tables (``plans``).
"""

__version__ = "0.1.0"
