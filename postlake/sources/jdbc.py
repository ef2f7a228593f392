"""Relational tables, read in parallel ranges that hold equally many rows."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class RelationalTable:
    """A table behind a JDBC driver. ``quote`` is what the database puts around names: ``"``, or a backtick in MySQL."""

    url: str
    name: str
    properties: dict = field(default_factory=dict)
    quote: str = '"'

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """The result of a query that the database runs."""
        return spark.read.jdbc(self.url, f"({sql}) result", properties=self.properties)

    def read(self, spark: SparkSession, predicates: list[str]) -> DataFrame:
        """All columns, in one task for each predicate."""
        return spark.read.jdbc(self.url, self.name, predicates=predicates, properties={"fetchsize": "10000", **self.properties})


def quoted(name: str, quote: str) -> str:
    return quote + name.replace(quote, quote * 2) + quote


def range_predicates(column: str, edges: list[int]) -> list[str]:
    """WHERE clauses that take every value of ``column`` once, nulls included, parted at ``edges``."""
    edges = sorted(set(edges))
    if not edges:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(edges, edges[1:])]
    return [f"{column} < {edges[0]} OR {column} IS NULL", *between, f"{column} >= {edges[-1]}"]


def read_relational(spark: SparkSession, table: RelationalTable, column: str = "index", ranges: int = 64) -> DataFrame:
    """All rows of ``table``, in ranges of its whole-number ``column`` with about as many rows each.

    Values with gaps or in clusters give even ranges too, since the database numbers the rows in their order. It does
    so from an index on the column, if there is one. Rows with one and the same value are never parted.
    """
    c = quoted(column, table.quote)
    parts = f"SELECT {c}, NTILE({int(ranges)}) OVER (ORDER BY {c}) AS part FROM {table.name} WHERE {c} IS NOT NULL"
    edges = table.query(spark, f"SELECT part, MIN({c}) AS edge FROM ({parts}) parts GROUP BY part").collect()  # a row per range
    return table.read(spark, range_predicates(c, sorted(int(e["edge"]) for e in edges)[1:]))
