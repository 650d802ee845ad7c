"""Load a raw delivery into the typed tables that all other jobs read."""

from pyspark.sql import DataFrame

from starcast.session import map_concurrently
from starcast.sources.delivery import Delivery
from starcast.sources.tables import table_path
from starcast.storage.outputs import overwrite_table


def load_tables(delivery: Delivery, data_dir: str) -> DataFrame:
    """Write one table per file and a quarantine table of invalid lines, overwriting earlier loads.

    Every record keeps its `line_no`. Returns the delivery's `line_counts`.
    """
    tables = delivery.tables()

    def write_table(name: str) -> None:
        overwrite_table(tables[name], table_path(data_dir, name))

    map_concurrently(delivery.lines.sparkSession, write_table, tables)
    return delivery.line_counts()
