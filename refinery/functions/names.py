"""Column references that work for any name, including '1' to '10' and names with dots."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """``F.col`` with the name quoted, so that digits, dots and blanks are taken literally."""
    return F.col("`" + name.replace("`", "``") + "`")
