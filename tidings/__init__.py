"""tidings: Spark jobs that clean, classify and score short social-media text.

The package is organised the way the work flows:

* ``sources``   -- reading tables, CSV corpora and raw JSON feed messages;
* ``functions`` -- column expressions (text cleaners, date parsing, word lists);
* ``operators`` -- DataFrame -> DataFrame building blocks (profiles, features,
  lexicon scoring, sampling, metrics);
* ``plans``     -- complete jobs of ``(spark, data_dir)`` that read the tables and
  return their result as a DataFrame;
* ``streaming`` -- the same jobs as Structured Streaming queries with
  checkpointed, exactly-once sinks.

Every job is written with the DataFrame API so Catalyst can prune, push down
and pipeline it; no job collects data to the driver beyond model-sized results
(label lists, vocabularies, confusion counts).
"""

__version__ = "0.1.0"
