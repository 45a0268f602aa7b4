"""Spark jobs that turn crawled pages of a study-orientation site into a profiled programme catalogue.

Sub-packages:

* ``functions`` - Column expressions: HTML text and attributes, URLs, text cleaning.
* ``sources``   - Readers and writers for the crawl tables and exported files.
* ``operators`` - DataFrame -> DataFrame building blocks (extraction, links, discovery, profiles).
* ``plans``     - Named jobs of ``(spark, data_dir)`` that read the tables and run the operators.
* ``streaming`` - Structured Streaming versions of the fetch-log jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
