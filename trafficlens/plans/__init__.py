"""Whole jobs (link analysis, request logging, normalisation, model training) and
``queries``, one runnable function per query taking ``(spark, data_dir)``."""
