"""logtally: mail-campaign log reports and text word counts as Spark DataFrame jobs.

Every public function either transforms DataFrames (``DataFrame -> DataFrame``,
composable with ``DataFrame.transform``) or runs a job over a folder of tables
(``(spark, tables_dir) -> DataFrame``). All work is expressed with built-in
Spark SQL expressions so that Catalyst can push filters and projections into
the scans and the aggregations run map-side before any shuffle.
"""

__version__ = "0.1.0"
