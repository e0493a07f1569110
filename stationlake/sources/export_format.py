"""The export tree as a table: Spark's format ``station_exports``.

    register(spark)
    exports.write.format("station_exports").mode("append").save(root)
    spark.read.format("station_exports").load(root).where("year = 2024")

A row is an export file at ``year/month/FAMILY/station_slug.xlsx`` below the root.
Filters on those four columns choose the folders and files that are opened.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Row, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from stationlake.sources.landed import FIT_PATTERN, open_store, store_object

SCHEMA = "key string, year int, month int, family string, station_slug string, length long, content binary"
_PATH_COLUMNS = ["year", "month", "family", "station_slug"]
_FITS = re.compile(FIT_PATTERN.replace(r"\z", r"\Z"))


@dataclass
class ExportFolder(InputPartition):
    """One family's exports of one month; a task lists and reads them."""

    path: str


@dataclass
class ExportReader(DataSourceReader):
    """Reads the exports that the filters on path columns leave."""

    root: str
    wanted: dict[str, set] = field(default_factory=dict)

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality filters on path columns; Spark applies the others."""
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in _PATH_COLUMNS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def _keeps(self, column: str, text: str) -> bool:
        allowed = self.wanted.get(column)
        return allowed is None or text in {str(v) for v in allowed}

    def partitions(self) -> list[InputPartition]:
        """One partition for each family folder; folders that can't hold a wanted export aren't listed."""
        filesystem, base = open_store(self.root)
        folders = [""]
        for column in _PATH_COLUMNS[:3]:
            below = []
            for folder in folders:
                found = filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True))
                names = (i.base_name for i in found if i.type == fs.FileType.Directory)
                below += [f"{folder}/{name}".lstrip("/") for name in names if self._keeps(column, name)]
            folders = below
        return [ExportFolder(f) for f in sorted(folders)] or [ExportFolder("")]

    def read(self, partition: ExportFolder) -> Iterator[pa.RecordBatch]:
        """The folder's exports, one file at a time."""
        if not partition.path:
            return
        filesystem, base = open_store(self.root)
        for found in filesystem.get_file_info(fs.FileSelector(f"{base}/{partition.path}", allow_not_found=True)):
            key = f"{partition.path}/{found.base_name}"
            fit = _FITS.match(key)
            if found.type != fs.FileType.File or not fit or not self._keeps("station_slug", fit[4]):
                continue
            with filesystem.open_input_stream(f"{base}/{key}") as stream:
                content = stream.read()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([key]),
                    pa.array([int(fit[1])], pa.int32()),
                    pa.array([int(fit[2])], pa.int32()),
                    pa.array([fit[3]]),
                    pa.array([fit[4]]),
                    pa.array([len(content)], pa.int64()),
                    pa.array([content], pa.binary()),
                ],
                names=["key", *_PATH_COLUMNS, "length", "content"],
            )


@dataclass
class ExportWriter(DataSourceWriter):
    """Stores each row's content at the place its path columns name; an export that is there already is replaced."""

    root: str

    def write(self, iterator: Iterator[Row]) -> WriterCommitMessage:
        filesystem, base = open_store(self.root)
        for row in iterator:
            key = f"{row.year}/{row.month}/{row.family}/{row.station_slug}.xlsx"
            if not _FITS.match(key):
                raise ValueError(f"no place for an export in the tree: {key}")
            store_object(filesystem, f"{base}/{key}", bytes(row.content))
        return WriterCommitMessage()


class ExportTree(DataSource):
    """The format's entry point; its path is the root of the tree."""

    @classmethod
    def name(cls) -> str:
        return "station_exports"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> ExportReader:
        return ExportReader(self.options["path"])

    def writer(self, schema: StructType, overwrite: bool) -> ExportWriter:
        if overwrite:
            raise ValueError("exports are replaced one by one; write with mode append")
        return ExportWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let it take filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ExportTree)
