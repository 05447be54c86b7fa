"""Cycle dating, floor estimation and gap reporting over keyed panels of time series, on Spark.

The package turns raw observation strings into a quarterly panel per area, dates each series'
turning points, fits a smooth floor through its cyclical lows and reports how far each observation
sits above that floor. Every operator is a DataFrame-to-DataFrame function, so all series of a panel
are processed by one distributed job.

Subpackages:

- ``functions``: column expressions (quarter labels, strict parsing, guarded ratios, exact means).
- ``sources``: declared schemas, table readers, payload parsing, catalog and parameter lookups, sinks.
- ``operators``: series preparation, turning points, phases, interpolation, floors, resampling,
  seasonal adjustment, reports and data-quality summaries.
- ``plans``: end-to-end jobs (panel build, gap report, refreshes, upserts) that read tables from a
  folder and write their outputs.
- ``streaming``: Structured Streaming versions of the panel refresh and payload ingest.
"""

__version__ = "0.1.0"
