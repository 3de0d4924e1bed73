"""tessera: raw tables to evaluated models on Spark, without pulling data onto one machine.

Sub-packages:

* ``sources``   - table loading with declared schemas, delimited-text readers and writers,
                  validated ingest with quarantine.
* ``functions`` - column expressions (text, arrays, hashing) that stay inside the JVM.
* ``operators`` - DataFrame-in, DataFrame-out building blocks: profiling, encoding, splits,
                  text features, regression, classification, clustering, recommendation,
                  sessionisation and approximate aggregates.
* ``plans``     - the jobs a data team runs, one function per report or table, each taking
                  ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the click-log jobs.
"""

__version__ = "0.3.0"
