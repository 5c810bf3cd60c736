"""Tables that grow by batches and stay small.

Parquet can't overwrite a row, so a continuous job appends: every batch writes a folder of its own,
named by its id, and a batch that is replayed after a failure rewrites that folder.  Readers keep
the latest version of each key.

Folders are merged as they gather: ``most`` of one tier become one folder of the next, without
superseded versions.  So each row is rewritten once per tier, and there are at most ``most - 1``
folders a tier, a number that grows with the logarithm of the batches.

A merged folder is complete before those that it replaces are removed.  Until then readers find some
versions twice, which changes nothing, so a merge may stop at any point.  Only folders that this
process wrote are merged and removed; those of an earlier run stay as they are.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodstream.session import claim_folder, remove_folder

#: By table root and tier, the folders that this process wrote and has not merged.
_folders: dict[str, dict[int, list[str]]] = defaultdict(lambda: defaultdict(list))


class BatchTable:
    """Rows with ``city`` and ``id`` as their key and ``order`` as their version, under the folder ``root``.

    ``schema`` names all columns.  The table is partitioned by city.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, order: Column, most: int = 8):
        self.spark, self.root, self.schema, self.order, self.most = spark, root, schema, order, most

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Writes one batch; the same id again replaces it."""
        self._write(rows, 0, str(batch_id))
        tier = 0
        while len(_folders[self.root][tier]) >= self.most:
            self._merge(_folders[self.root][tier][:], tier + 1, str(batch_id))
            tier += 1

    def compact(self) -> None:
        """Merges everything that this process wrote into a single folder without superseded versions."""
        tiers = _folders[self.root]
        folders = [path for tier in tiers.values() for path in tier]
        if len(folders) > 1:
            self._merge(folders, max(tiers) + 1, "all")

    def stored(self) -> DataFrame:
        """Every row in the table's files, superseded versions included."""
        return self._rows([self.root])

    def read(self) -> DataFrame:
        """The latest version of every row."""
        return self._latest(self.stored())

    def _rows(self, paths: list[str]) -> DataFrame:
        rows = self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths)
        return rows.select(*StructType.fromDDL(self.schema).names)

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [x for x in rows.columns if x not in ("city", "id")]
        kept = rows.groupBy("city", "id").agg(F.max_by(F.struct(*values), self.order).alias("_row"))
        return kept.select("city", "id", "_row.*").select(*rows.columns)

    def _write(self, rows: DataFrame, tier: int, name: str) -> None:
        path = f"{self.root}/tier={tier}/batch={name}"
        rows.write.mode("overwrite").partitionBy("city").parquet(path)
        if path not in _folders[self.root][tier]:
            _folders[self.root][tier].append(path)
            claim_folder(path)

    def _merge(self, folders: list[str], tier: int, name: str) -> None:
        self._write(self._latest(self._rows(folders)), tier, name)
        for path in folders:
            remove_folder(self.spark, path)
        for paths in _folders[self.root].values():
            paths[:] = [x for x in paths if x not in folders]
