"""Raw to bronze: load every record exactly once, as received, with source and ingestion time audit columns.

A load first claims unprocessed files by recording them in the source's ledger. It then appends their records to
bronze, quarantines any unparseable text, and finally writes a completion marker. Each step is atomic, so the next
run can resume an interrupted load.
"""

from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.raw_zone import (
    FileFormat,
    RawSource,
    RawZone,
    parse_records,
    cast_fields,
)
from tillhouse.storage.lake import Lake

LEDGER_SCHEMA = schemas.columns(
    file_path=schemas.TEXT, modified_at=schemas.TIME, ingest_time=schemas.TIME
)
QUARANTINE_SCHEMA = schemas.columns(
    schemas.FILE_AUDIT, reason=schemas.TEXT, raw_text=schemas.TEXT
)

# Broadcast a load's file paths up to this measured size (about two million files).
# Above it, the join shuffles the file contents.
MAX_BROADCAST_PATH_BYTES = 128 * 1024 * 1024


@dataclass
class LoadCounts:
    """Counts of the files and rows added for one source in a single run."""

    new_files: int = 0
    rows_appended: int = 0
    quarantined: int = 0


class BronzeLoader:
    """Incremental loader that manages one raw source's bronze table, quarantine table and file ledger."""

    def __init__(self, lake: Lake, source: RawSource):
        self.source = source
        self.table = lake.table(
            f"bronze/{source.name}", schemas.columns(source.schema, schemas.FILE_AUDIT)
        )
        self.quarantine = lake.table(f"quarantine/raw/{source.name}", QUARANTINE_SCHEMA)
        self.ledger = lake.table(f"ledger/{source.name}", LEDGER_SCHEMA)
        self._files = lake.files

    def load(self, raw: RawZone, ingest_time: datetime) -> LoadCounts:
        """Resume any interrupted load, then load new files. Empty and corrupt files also count as processed."""
        pending_id = self.open_claim()
        claimed_files = self.ledger.read_or_empty()
        counts = LoadCounts()
        processed_files = (
            claimed_files.join(
                self.ledger.read_load(pending_id), "file_path", "left_anti"
            )
            if pending_id
            else claimed_files
        )
        raw = raw.beyond(self.source, processed_files)
        files = raw.files(self.source)
        if pending_id:
            if (
                not self.ledger.read_load(pending_id)
                .join(files, "file_path", "left_anti")
                .isEmpty()
            ):
                raise FileNotFoundError(
                    f"this run cannot see all files claimed in {self.ledger.load_path(pending_id)}"
                )
            self._finish(pending_id, raw, counts)

        load_id = f"{len(self.ledger.loads()) + 1:08d}-{uuid4().hex[:8]}"
        new_files = files.join(claimed_files, "file_path", "left_anti")
        counts.new_files = self.ledger.append_once(
            new_files.withColumn("ingest_time", timestamp_literal(ingest_time)), load_id
        )
        if counts.new_files:
            self._finish(load_id, raw, counts)
        return counts

    def open_claim(self) -> str | None:
        """Return the latest load id if it has no completion marker, meaning its files may not be in bronze yet."""
        load_ids = self.ledger.loads()
        return (
            load_ids[-1]
            if load_ids and not self._files.exists(self._finished_marker(load_ids[-1]))
            else None
        )

    def _finish(self, load_id: str, raw: RawZone, counts: LoadCounts) -> None:
        records = self._claimed_records(load_id, raw).persist()
        try:
            counts.rows_appended += self.table.append_once(
                records.filter(F.col("reason").isNull()), load_id
            )
            counts.quarantined += self.quarantine.append_once(
                records.filter(F.col("reason").isNotNull()), load_id
            )
        finally:
            records.unpersist()
        self._files.touch(self._finished_marker(load_id))

    def _claimed_records(self, load_id: str, raw: RawZone) -> DataFrame:
        claimed_files = self.ledger.read_load(load_id)
        min_time_exprs = [
            F.min(F.unix_micros(name)) for name in ("modified_at", "ingest_time")
        ]
        min_modified_at, ingest_time, path_bytes = claimed_files.agg(
            *min_time_exprs, F.sum(F.octet_length("file_path"))
        ).first()
        paths = claimed_files.select("file_path")
        if path_bytes <= MAX_BROADCAST_PATH_BYTES:
            paths = F.broadcast(paths)
        # This filter is pushed down to the file listing, so files from earlier loads are not reopened.
        recent_chunks = raw.pieces(self.source).filter(
            F.col("modified_at") >= F.timestamp_micros(F.lit(min_modified_at))
        )
        claimed_chunks = lookup_join(recent_chunks, paths, "file_path", "left_semi")

        is_malformed = F.col("record").isNull()
        reason = (
            "broken_file"
            if self.source.layout is FileFormat.JSON_ARRAY
            else "malformed_line"
        )
        return parse_records(claimed_chunks, self.source).select(
            *cast_fields(F.col("record"), self.source.schema),
            F.timestamp_micros(F.lit(ingest_time)).alias("ingest_time"),
            F.col("file_path").alias("source_file"),
            F.lit(self.source.name).alias("data_source"),
            F.when(is_malformed, reason).alias("reason"),
            F.when(is_malformed, F.col("text")).alias("raw_text"),
        )

    def _finished_marker(self, load_id: str) -> str:
        return f"{self.ledger.load_path(load_id)}/_FINISHED"
