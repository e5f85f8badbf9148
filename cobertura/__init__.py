"""Spark-native jobs that turn land-cover polygon layers into release products.

The package is organised by what a step does:

* ``sources``   -- reading the input tables and decoding / encoding WKB geometry.
* ``functions`` -- Column-level helpers (targets, rounding, names, geometry arrays,
  cell areas, colour ramps).
* ``operators`` -- table-level DataFrame -> DataFrame steps (layers, boundaries,
  validity, raster, legends, edit merges).
* ``plans``     -- whole jobs (vector, raster, national and boundary releases) and
  the ``(spark, root)`` query functions built from the operators.
* ``streaming`` -- the edit log merged as a restartable Structured Streaming job.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
