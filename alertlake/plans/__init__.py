"""Ready-to-run jobs over a folder of input tables.

Every job takes ``(spark, tables_dir)``: it reads the Parquet tables it needs
from that folder and returns a lazy DataFrame. Jobs that write keep their
output under a fresh folder of the cluster's shared directory.
"""
