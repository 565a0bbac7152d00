"""The reports, each a function of ``(spark, data_dir)`` returning a DataFrame.

* ``calendar`` -- counts and rankings over occurrence and report dates.
* ``periods`` -- parts of the day and hours, from typed tables or CSV lines.
* ``demographics`` -- victim descent, ZIP income selection, reverse geocoding.
* ``distances`` -- distances to the assigned and the nearest station.
* ``places`` -- nearest sites and ZIP codes of any number, better station positions.
* ``patterns`` -- series of like crimes, near repeats, hotspot scores, method codes that go together.
* ``outlook`` -- forecasts per area, and reports still to arrive for past months.
* ``summary`` -- incident figures for all combinations of their dimensions.
* ``from_files`` -- the published reports from CSV and text files alone.
* ``catalog`` -- crime codes, method codes, premises, hotspots, weapon shares.
* ``quality`` -- loading, profiling, quarantine and duplicate checks.
* ``storage`` -- partitioned writes, CSV export, the current-state upsert and the history of reports.
* ``check_sql`` -- shared pieces of the DuckDB statements the tests compare with.
"""
