"""The storage location and format of a source table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fleetposture.sources.csv_chunks import POSITION_COLUMN, read_chunks

# Standard CSV: quotes are escaped by doubling, and quoted fields may contain line breaks.
_CSV_OPTIONS = {"escape": '"', "multiLine": "true"}


@dataclass(frozen=True)
class Location:
    """A path and its file ``format``, or a catalog table name if no format is given.

    ``schema`` avoids a schema inference pass for text formats. ``order_by`` defines the input order of a table with no
    ``row_seq`` column; the default is natural file order, where ``2.csv`` comes before ``10.csv``. CSV files must have
    a header, except for warehouse export chunks, which take their names from ``column_names`` and their types from
    ``schema``.
    """

    address: str
    format: str | None = None
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    order_by: Sequence[str] = ()
    column_names: Sequence[str] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.read_placed(spark).drop(POSITION_COLUMN)

    def read_placed(self, spark: SparkSession) -> DataFrame:
        """Like ``read``, but include ``POSITION_COLUMN`` if the rows are not returned in file order."""
        if self.format == "csv" and self.column_names:
            return read_chunks(
                spark, self.address, self.column_names, self.schema, **self.options
            )
        defaults = {**_CSV_OPTIONS, "header": "true"} if self.format == "csv" else {}
        reader = spark.read.options(**{**defaults, **self.options})
        return (
            reader.load(self.address, self.format, self.schema)
            if self.format
            else reader.table(self.address)
        )
