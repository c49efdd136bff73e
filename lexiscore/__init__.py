"""lexiscore: lexicon-based sentiment analytics for review tables on Apache Spark.

The library turns a table of landed review records and a few word lists into
scored reviews, evaluation tables and exploratory summaries.  Every operator is
a ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
plans are optimised by Catalyst and run on any cluster size.

Sub-packages:

* ``functions`` - column expressions (tokenizer pattern, label and lexicon recodes).
* ``sources``   - readers for the crawl table, CSV exports and word-list files.
* ``operators`` - table operators (tokenizing, scoring, evaluation, profiling, ...).
* ``plans``     - end-to-end jobs wired from the operators, one per analysis.
* ``streaming`` - Structured Streaming jobs and the file-by-file upsert store.

Every job can also be run from the command line: ``python -m lexiscore --list``.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
