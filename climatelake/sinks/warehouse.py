"""Export to and read from an external SQL warehouse over a connector.

The connector is a format parameter (``jdbc`` by default); callers pass its options
(URL, credentials, driver). Nothing here opens a connection until a write or read runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

REQUIRED_WAREHOUSE_OPTIONS = ("url",)


class WarehouseSettingsError(ValueError):
    """Connection settings are missing."""


def check_options(options: dict[str, str], required=REQUIRED_WAREHOUSE_OPTIONS) -> None:
    """Report every missing connection setting at once."""
    missing = [k for k in required if not options.get(k)]
    if missing:
        raise WarehouseSettingsError("missing warehouse setting(s): " + ", ".join(missing))


def warehouse_write(df: DataFrame, table_name: str, *, options: dict[str, str],
                    fmt: str = "jdbc", mode: str = "overwrite") -> None:
    """Write ``df`` to ``table_name`` in the warehouse, overwriting by default."""
    if fmt == "jdbc":
        check_options(options)
    (df.write.format(fmt).options(**options).option("dbtable", table_name)
     .mode(mode).save())
