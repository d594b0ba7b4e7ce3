"""End-to-end jobs. Each takes ``(spark, tables_dir)``: it reads the named Parquet tables of that
folder, runs the operators, writes any outputs the job owes into a fresh run folder under the
session's shared checkpoint folder, and returns the result as a DataFrame."""
