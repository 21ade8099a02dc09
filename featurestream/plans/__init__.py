"""Jobs: each reads the landed tables from a folder and returns (or writes) a result.

Every public function here takes ``(spark, tables_dir)`` plus optional
parameters, reads the tables it needs from ``tables_dir`` and returns a
DataFrame; jobs that also write tables take an output folder.
"""
