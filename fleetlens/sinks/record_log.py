"""A Spark data source, written in Python, that appends records to a folder as Parquet files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType


@dataclass
class Written(WriterCommitMessage):
    """The file that a task wrote, None without rows."""

    name: str | None


class RecordLogWriter(DataSourceArrowWriter):
    """Tasks write hidden files; the commit shows them, so readers never see those of failed tasks."""

    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, folder = FileSystem.from_uri(self.path)
        name, file = None, None
        for batch in batches:
            if file is None:
                name = f"{uuid.uuid4().hex}.parquet"
                store.create_dir(folder)
                file = pq.ParquetWriter(f"{folder}/.{name}", batch.schema, filesystem=store)
            file.write_batch(batch)
        if file is not None:
            file.close()
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = FileSystem.from_uri(self.path)
        store.create_dir(folder)
        for message in messages:
            if message and message.name:
                store.move(f"{folder}/.{message.name}", f"{folder}/{message.name}")

    def abort(self, messages: list[Written | None]) -> None:
        """Hidden files of an aborted write stay unread."""


class RecordLog(DataSource):
    """``records.write.format("record_log").option("path", folder).mode("append").save()``."""

    @classmethod
    def name(cls) -> str:
        return "record_log"

    def writer(self, schema: StructType, overwrite: bool) -> RecordLogWriter:
        if overwrite:
            raise ValueError("a record log is only appended to")
        return RecordLogWriter(self.options["path"])
