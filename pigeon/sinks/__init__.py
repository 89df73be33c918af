"""Writers for batch outputs and streaming queries."""

from pigeon.sinks.batch import write_csv_table

__all__ = [ "write_csv_table"]
