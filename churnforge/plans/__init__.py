"""End-to-end jobs. Each public ``run_*``/query function takes ``(spark, source_dir)``.

Jobs read the source tables from ``source_dir`` and write their outputs under
the shared working folder (see :mod:`churnforge.session`).
"""
