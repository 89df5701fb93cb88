"""meterline: Spark jobs for taxi meter records and the fixture files that feed them.

The library reads trip records, a zone lookup and raw fixture files, checks them,
loads the JSON and CSV fixtures they carry, reports on them and writes them out,
all as Spark DataFrame plans that run unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"
