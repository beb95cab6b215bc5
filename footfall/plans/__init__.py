"""End-to-end batch jobs.

Every job is a function ``job(spark, inputs, ...)`` that returns its result as a DataFrame. ``inputs`` is described in
:mod:`footfall.sources.inputs`. A job that writes data takes an ``output`` folder, writes to subfolders of it,
and returns the stored result. ``output`` defaults to a new folder under ``spark.checkpoint.dir``.

Jobs that can be expressed in SQL have an equivalent ``<job>.sql`` next to their code; see :mod:`footfall.specifications`.
"""
