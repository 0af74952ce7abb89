"""Persist fitted models as folders of tables that are replaced atomically."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from quintet.sources.store import VersionedTable


@dataclass(frozen=True)
class ModelStore:
    """A single-row ``settings`` table and any number of named tables that share one version number.

    The settings are written last and determine which version is read, so an interrupted save leaves the previous model
    intact.
    """

    spark: SparkSession
    path: str

    def version(self) -> int:
        """Return the latest model version, starting at 0, or -1 if no model has been saved."""
        return self._table("settings").latest_version()

    def save(self, settings: DataFrame, **tables: DataFrame) -> None:
        """Save a new version, replacing the existing model regardless of its type."""
        version = self.version() + 1
        for name, df in {**tables, "settings": settings}.items():
            self._table(name).replace(df, version)

    def load(self, *names: str) -> tuple[Row, *tuple[DataFrame, ...]]:
        """Return the settings and the named tables of the latest fully saved model."""
        version = self.version()
        if version < 0:
            raise FileNotFoundError(f"No saved model in {self.path}.")
        return self._table("settings").read(version).first(), *(
            self._table(name).read(version) for name in names
        )

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{name}")
