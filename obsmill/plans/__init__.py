"""Built-in jobs over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The directory holds the tables in `obsmill.schemas.TABLES` as `<name>.parquet` and is never modified.
Jobs that write data read it back and return it. They write to `output`, where later runs resume
from earlier ones, or by default to a temporary directory that is removed when the application exits.
"""
