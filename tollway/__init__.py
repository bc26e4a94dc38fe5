"""Highway toll analytics on Spark DataFrames.

The package reads raw exit log lines and the station distance file, keeps the
paid truck trips, and reports toll revenue per day or month and vehicle class,
both as recorded under weight-based pricing and as repriced by a per-kilometre
class tariff. Around those reports it offers sensitivity sweeps over tariffs and
tolerances, data quality reports, route and network analysis, approximate
sketches, models, streaming ingestion and a word count.

Layout:

* ``functions`` - column expressions (field parsing, money, time keys)
* ``sources``   - readers for the exit logs, the distance file and tariffs
* ``operators`` - reusable DataFrame-in, DataFrame-out building blocks
* ``plans``     - the reports and analyses, each a function of (spark, root)
* ``sinks``     - report and table writers
* ``streaming`` - Structured Streaming versions of the ingestion and reports
"""

__version__ = "0.1.0"
