"""Ready-made jobs over a folder of stored tables; each takes ``(spark, folder)``."""
