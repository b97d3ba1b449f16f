"""Learning analytics on Spark.

The package turns course-platform exports (visit log, submitted works, user
accounts) and teacher files (video lengths, syllabus, rosters) into clean
stored tables, class reports, behaviour features, points, levels and badges.
Every operator is a function from DataFrames to a DataFrame and answers for
all learners and classes at once; a single learner is a filter on the result.

Subpackages:

* ``sources``   - table, CSV and workbook readers; new-table, append and by-date writes.
* ``functions`` - column expressions shared by several operators.
* ``operators`` - cleaning, merging, reports, features, scoring and badges.
* ``plans``     - the sync pipelines, form batches and runnable jobs.
* ``streaming`` - the same sync and feature jobs over arriving files, with
  per-batch table versions.

From a shell: ``python -m learnlytics --list`` lists the jobs and
``python -m learnlytics JOB DATA_DIR OUTPUT`` runs one into a new Parquet table.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
