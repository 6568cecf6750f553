"""Reading extracts and writing layers."""

from storemart.sources.raw import RAW_TABLES, Raw, land_csv, read_extract
from storemart.sources.layers import read_layer, work_root, write_layer

__all__ = ["RAW_TABLES", "Raw", "land_csv", "read_extract", "read_layer", "work_root", "write_layer"]
