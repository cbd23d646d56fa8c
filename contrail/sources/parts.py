"""Tables kept current by replacing single parts, such as the days that new reports touch.

Every step writes the parts it changes into a folder of its own.  A version of
the table is a small list saying which step wrote each part's current files; it
is written last, so a step that breaks off changes nothing and can be repeated.
Steps compare as text; name them so that later ones sort last.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from contrail.sources.tables import VERSION_PREFIX, current_version, replace_table, table_exists


@dataclass(frozen=True)
class PartTable:
    """Where a table of parts lives, and the text column that names a row's part."""

    data: str
    versions: str
    part: str

    def last_step(self, spark: SparkSession) -> str | None:
        """The newest finished step."""
        version = current_version(spark, self.versions)
        return None if version is None else version.rsplit(VERSION_PREFIX, 1)[-1]

    def _steps(self, spark: SparkSession) -> dict[str, str]:
        version = current_version(spark, self.versions)
        return {} if version is None else {row[self.part]: row["step"] for row in spark.read.parquet(version).collect()}

    def held(self, spark: SparkSession) -> set[str]:
        """Names of the parts that the table has."""
        return set(self._steps(spark))

    def read(self, spark: SparkSession, schema: StructType, parts: Iterable[str] | None = None) -> DataFrame:
        """The current rows, of all parts or of some."""
        steps = self._steps(spark)
        wanted = steps if parts is None else steps.keys() & set(parts)
        folders = [f"{self.data}/step={steps[name]}/{self.part}={name}" for name in sorted(wanted)]
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def write(self, rows: DataFrame, step: str) -> None:
        """Write whole parts under ``step``, in place of what a failed attempt left; not yet current."""
        rows.write.mode("overwrite").partitionBy(self.part).parquet(f"{self.data}/step={step}")

    def commit(self, spark: SparkSession, step: str, replaced: Iterable[str] = ()) -> None:
        """Make the parts that ``step`` wrote current; those of ``replaced`` that it did not write are empty now."""
        folder = f"{self.data}/step={step}"
        written = []
        if table_exists(spark, folder):
            rows = spark.read.schema(f"{self.part} string").option("basePath", folder).parquet(folder)
            written = [row[0] for row in rows.distinct().collect()]
        gone = set(replaced)
        steps = {name: old for name, old in self._steps(spark).items() if name not in gone} | {name: step for name in written}
        version = spark.createDataFrame(sorted(steps.items()), f"{self.part} string, step string").coalesce(1)
        replace_table(version, self.versions, step, mode="overwrite")
