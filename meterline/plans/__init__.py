"""Plans: runnable jobs that read a data folder (or catalog) and return or write results.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; jobs that write also leave
their tables and files under the session's shared folder (see ``meterline.session``).
"""
