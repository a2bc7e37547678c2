"""fundscope: research-grant funding analytics as Spark DataFrame jobs.

The package turns stored grant listing and detail pages, earlier JSON
exports, university award records, dashboard workbook rows and federal
subaward extracts into typed tables, and reports funding by funder,
sponsor, campus and fiscal year.

Layout:

* ``sources``   readers and writers (Parquet tables, JSON, CSV, campus files)
* ``functions`` column expressions and the small per-row HTML text helper
* ``operators`` DataFrame -> DataFrame transformations, chainable with
  ``DataFrame.transform``
* ``plans``     end-to-end jobs that read a folder of tables and return or
  store a result
* ``streaming`` incremental versions of the grant, award-total and subaward
  jobs built on Structured Streaming
"""

__version__ = "0.1.0"
