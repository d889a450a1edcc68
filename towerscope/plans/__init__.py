"""Named queries over a data folder holding the stored tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; nothing is collected.
"""
