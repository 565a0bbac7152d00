"""DataFrame-level building blocks shared by the reports.

* ``ranking`` -- numbered top rows per group and overall.
* ``joins`` -- broadcasts behind a row-count check.
* ``sites`` -- distances to a bounded station table held as literals.
* ``nearest_places`` -- exact nearest place where both points and places may be many.
* ``components`` -- groups of whatever links connect.
* ``geocoding`` -- reverse geocoding and ZIP income selection.
* ``profiling`` -- schema and NULL profiles, validity, copies and duplicates.
"""
