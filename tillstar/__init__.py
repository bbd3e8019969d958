"""tillstar: turn dirty invoice-line batches into an audited star-schema warehouse on Spark.

The package is a set of DataFrame -> DataFrame functions:

* ``functions``  column expressions: text cleaning, strict parsing, fingerprints, exact money.
* ``operators``  data-quality classification, dimension and fact merges, KPIs, run-log reports
                 and reconciliation checks.
* ``sources``    the warehouse layout on shared storage, spreadsheet and manifest readers, JDBC.
* ``plans``      the end-to-end load and the named jobs that read a folder of tables.
* ``streaming``  Structured Streaming versions of the landing-zone reports and the load.
"""

__version__ = "0.1.0"
