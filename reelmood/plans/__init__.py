"""Ready-to-run jobs over a folder of tables, each ``job(spark, tables_folder) -> DataFrame``."""
