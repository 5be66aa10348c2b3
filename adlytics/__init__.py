"""Ad-spend and online-store sales analytics on Spark.

The package cleans raw ad-platform and web-shop exports, audits the cleaning,
builds a five-table star schema, and serves views, dashboard measures, report
datasets, anomaly alerts and ROAS-weighted budget splits as DataFrame
functions.

Layout:

* ``functions``  column expressions: text, numbers, dates, ratios.
* ``sources``    readers and writers for exports, request tables and the
                 stored warehouse.
* ``operators``  DataFrame-to-DataFrame building blocks: cleaning, audit,
                 star schema, views, measures, reports and insights.
* ``plans``      end-to-end jobs that read a folder of input tables and
                 return one result DataFrame each.
* ``streaming``  incremental refresh and Structured Streaming jobs over
                 landed export files.
"""

__version__ = "0.1.0"
