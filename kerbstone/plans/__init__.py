"""Job definitions.

A job is a function `(spark, source) -> DataFrame`, where `source` is its input directory. Jobs that write
output take a third argument, `target`; see `kerbstone.storage.target.Target`. A `<job>.sql` file next to the
code expresses the same result in plain SQL; see `kerbstone.plain_sql`.
"""
