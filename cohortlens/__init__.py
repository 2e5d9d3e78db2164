"""cohortlens: forum-archive cohort analytics on Spark.

* ``sources``   - input tables, dump lines, ingestion, file formats, the merged posts table
* ``functions`` - column expressions: tokens, Porter stems, word counts, UTC time keys
* ``operators`` - DataFrame-to-DataFrame building blocks (cohorts, counts, rates, terms,
  time profiles, overlaps, distributions and tests, sketches, lookalike model)
* ``plans``     - the study's reports as functions of (spark, table folder), the one-run
  comparison report and the file outputs
* ``streaming`` - continuous ingestion and running counts over arriving dump files
"""
