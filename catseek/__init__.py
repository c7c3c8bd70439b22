"""catseek: multi-keyword search over database catalogs and text tables on Spark.

Given a set of keywords (LIKE patterns), the library finds the catalog objects
whose definition text, own name, column names or messaging names contain all
or any of them, across any number of databases in one distributed job, and
returns ranked reports with one flag column per keyword.  The matching
operators work on any table with a key and a text column, so they also search
plain text corpora.

Subpackages:

* ``sources``    reading and ingesting the raw catalog extracts
* ``functions``  column expressions: LIKE patterns, case rules, type codes
* ``operators``  DataFrame-to-DataFrame building blocks (scope, searches, matrix)
* ``plans``      complete jobs: reports, request handling, profiles
* ``streaming``  Structured Streaming versions of the ingest and search jobs
"""

__version__ = "0.1.0"
