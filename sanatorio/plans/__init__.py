"""Jobs over the hospital tables: reports, audits, lookups and registration.

Every job takes ``(spark, source, **parameters)``, where ``source`` is a
folder of ``<table>.parquet`` files or a mapping of table name to DataFrame,
and returns a lazy DataFrame.
"""
