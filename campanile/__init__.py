"""campanile: Spark-native reports, cleaning jobs, stream ingestion and text features.

The library is a set of ``DataFrame -> DataFrame`` transforms and ``Column -> Column``
helpers. Subpackages:

* ``functions``  column expressions (parsing, cleaning, rounding, arrays)
* ``operators``  reusable relational and text operators
* ``sources``    readers and writers for tables, CSV, JSON lines and pages
* ``plans``      end-to-end jobs over named tables (exams, catalogue, posts, reviews)
* ``streaming``  Structured Streaming ingestion of the post topic
"""

__version__ = "0.1.0"
