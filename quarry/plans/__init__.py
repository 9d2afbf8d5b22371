"""The jobs. Each public job takes ``(spark, tables_dir)``, reads the tables it needs
with declared schemas and returns a DataFrame; the ``*_df`` functions beside them hold
the logic on DataFrames and are what tests exercise with hand-built rows."""
