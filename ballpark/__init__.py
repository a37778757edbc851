"""Play-by-play baseball analytics as Spark DataFrame plans.

Subpackages:

* ``sources``   -- reading the stored tables and loading raw CSV exports.
* ``streaming`` -- incremental loads of files dropped into a folder.
* ``functions`` -- column expressions: team rename rules, game-id parts,
  per-play indicators and the run-value formulas.
* ``operators`` -- reusable relational building blocks: size-checked
  broadcast joins, skew-safe ranking, materialisation.
* ``plans``     -- the analytics themselves (matchups, one-and-done seasons,
  runs created, wins above replacement), each a function of DataFrames.

``ballpark.jobs`` wires the plans to a folder of stored tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
