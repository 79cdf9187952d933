"""The layered table store: ``<root>/<layer>/<table>`` folders of Parquet parts.

Data is never overwritten. A job writes new part folders and then commits, in
one rename, a small file that lists the parts of the table from then on. Readers
resolve the latest list once, so a result that was read before keeps its files,
a stopped run leaves the table as it was, and jobs that replace the same table at
the same time both succeed; the later commit counts. Part folders that no list
names any more can be removed by age with the storage's own life-cycle rules.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


class TableStore:
    """Parquet tables of one warehouse root, addressed as ``layer.table``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        layer, table = name.split(".")
        return f"{self.root}/{layer}/{table}"

    def new_part(self, name: str) -> str:
        """A folder for a new part, which belongs to the table once it is committed."""
        return f"{self.path(name)}/{uuid.uuid4().hex}"

    def _files(self, path: str):
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return jpath, jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _latest(self, name: str) -> str | None:
        folder, fs = self._files(f"{self.path(name)}/_commits")
        if not fs.exists(folder):
            return None
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        return max((n for n in names if n.endswith(".json") and not n.startswith(".")), default=None)

    def parts(self, name: str) -> list[str]:
        """The part folders that the table has now."""
        latest = self._latest(name)
        if latest is None:
            return []
        lines = self.spark.read.text(f"{self.path(name)}/_commits/{latest}").collect()
        return [part if ":/" in part or part.startswith("/") else f"{self.path(name)}/{part}" for part in json.loads(lines[0][0])]

    def commit(self, name: str, parts: list[str]) -> None:
        """Make the table consist of these part folders, which may belong to another table too."""
        latest = self._latest(name)
        turn = max(time.time_ns(), int(latest.split("-")[0]) + 1 if latest else 0)
        label = f"{turn:020d}-{uuid.uuid4().hex}.json"
        target, fs = self._files(f"{self.path(name)}/_commits/{label}")
        hidden, _ = self._files(f"{self.path(name)}/_commits/.{label}")
        out = fs.create(hidden, False)
        out.write(json.dumps([p.removeprefix(self.path(name) + "/") for p in parts]).encode())
        out.close()
        if not fs.rename(hidden, target):
            raise OSError(f"cannot commit {name}")

    def exists(self, name: str) -> bool:
        return self._latest(name) is not None

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        parts = self.parts(name)
        if not parts:
            raise ValueError(f"no table {name} below {self.root}")
        df = self.spark.read.parquet(*parts)
        return df.select(*columns) if columns else df

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Make ``df`` the whole table and return the stored rows."""
        part = self.new_part(name)
        df.write.parquet(part)
        self.commit(name, [part])
        return self.spark.read.parquet(part)


def write_summary_csv(df: DataFrame, path: str, order_by: list, header: bool = True) -> None:
    """Write a small ordered report as one CSV file with a header and no index column.

    Only for reports with a bounded row count (one row per feature or per
    check): the rows are brought into a single partition to keep their order.
    """
    df.coalesce(1).sortWithinPartitions(*order_by).write.option("header", header).csv(path)
