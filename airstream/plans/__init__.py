"""Jobs: each function takes (spark, data_dir) and returns a DataFrame.

`data_dir` is the folder holding the landed tables (`<name>.parquet`).
Jobs that persist results write under a fresh folder of the shared
checkpoint location and return what they read back.
"""
