"""Sources: files, archives, workbooks, databases and HTTP services."""
from strata.sources.jdbc import read_jdbc

__all__ = [name for name in dir() if not name.startswith("_")]
