"""Source definitions, file discovery and record parsing for the raw zone."""

import hashlib
import json
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.csv_text import CSV_OPTIONS, line_fields
from tillhouse.functions.evaluation import evaluate_once, bind_once
from tillhouse.functions.json_text import array_items, object_fields
from tillhouse.functions.parsing import is_blank, parse_as
from tillhouse.operators.frames import union_all
from tillhouse.storage.files import is_hidden, escape_glob
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.storage.tables import create_empty_df

# The header line of the price tracker's files.
PRICE_HEADER = "timestamp,vendor,vendor_product_id,price"

# Number of leading hex digits of each path's hash that are summed into a folder's checksum.
CHECKSUM_DIGITS = 15

FILE_TEXTS = schemas.columns(
    file_path=schemas.TEXT,
    modified_at=schemas.TIME,
    size_bytes=schemas.LONG,
    text=schemas.TEXT,
)


class FileFormat(Enum):
    """The record layout of a raw file."""

    JSON_LINES = "one JSON object per line"
    JSON_ARRAY = "one JSON array of objects, or one object, per file"
    CSV = "one record per line, between header lines"


@dataclass(frozen=True)
class RawSource:
    """A source of raw files. In ``pattern``, a ``*`` wildcard matches within a single path segment."""

    name: str
    pattern: str
    layout: FileFormat
    schema: StructType
    header: str | None = None

    @property
    def folder(self) -> str:
        """The source's root folder, relative to the lake's base path."""
        return self.pattern.split("/*")[0]

    def matches(self, file_path: Column) -> Column:
        """Check whether a path relative to the lake's base matches this source's pattern."""
        regex = (
            re.escape(self.pattern).replace(r"\*/", "[^/]*+/").replace(r"\*", "[^/]*")
        )
        return file_path.rlike(rf"\A{regex}\z")


# Each source's bronze table name and landing path pattern, relative to the lake's base path.
ORDERS = RawSource(
    "order_events", "raw/order_raw/*/*.jsonl", FileFormat.JSON_LINES, schemas.RAW_ORDER
)
USERS = RawSource(
    "users", "raw/users/*/*.json", FileFormat.JSON_ARRAY, schemas.RAW_USER
)
PRODUCTS = RawSource(
    "products", "raw/products/*/*/*.json", FileFormat.JSON_ARRAY, schemas.RAW_PRODUCT
)
PRICES = RawSource(
    "price_history",
    "raw/price_history/*/*/*.csv",
    FileFormat.CSV,
    schemas.RAW_PRICE,
    PRICE_HEADER,
)

JSON_SOURCES = (ORDERS, USERS, PRODUCTS)
ALL_SOURCES = (*JSON_SOURCES, PRICES)


class RawZone(ABC):
    """A collection of raw files, identified by their paths relative to the lake's base."""

    @abstractmethod
    def files(self, source: RawSource | None = None) -> DataFrame:
        """Return ``file_path``, ``modified_at``, ``size_bytes`` and ``text`` for a source's files, or for all files."""

    @abstractmethod
    def lines(self, source: RawSource) -> DataFrame:
        """Like ``files``, but return one row per line. ``text`` excludes the trailing LF or CRLF."""

    def beyond(self, source: RawSource, ingested_df: DataFrame) -> "RawZone":
        """Return a zone containing at least the source's files whose ``file_path`` is not in ``ingested_df``."""
        return self

    def pieces(self, source: RawSource) -> DataFrame:
        """Return the units of text to accept or reject: whole files or lines, excluding blanks and headers."""
        text_df = (
            self.files(source)
            if source.layout is FileFormat.JSON_ARRAY
            else self.lines(source)
        )
        return text_df.filter(
            ~is_blank(F.col("text")) & ~F.col("text").eqNullSafe(source.header)
        )


class RawTable(RawZone):
    """A raw zone backed by a table with ``file_path``, ``modified_at`` and ``file_text`` columns."""

    def __init__(self, landing_files: DataFrame):
        self._files = landing_files.select(
            "file_path",
            "modified_at",
            F.octet_length("file_text").cast("long").alias("size_bytes"),
            F.col("file_text").alias("text"),
        )

    def files(self, source: RawSource | None = None) -> DataFrame:
        return (
            self._files.filter(source.matches(F.col("file_path")))
            if source
            else self._files
        )

    def lines(self, source: RawSource) -> DataFrame:
        return self.files(source).withColumn(
            "text", F.explode(F.split("text", r"\r?\n"))
        )


class RawFolder(RawZone):
    """A raw zone backed by the files in a lake's ``raw`` folder.

    A source's files are stored in folders named by date or run timestamp, which are listed one at a time. ``listing``
    maps folders to their file names and restricts the zone to those folders.
    """

    def __init__(self, lake: Lake, listing: Mapping[str, list[str]] | None = None):
        self._lake = lake
        self._listing = listing

    def beyond(self, source: RawSource, ingested_df: DataFrame) -> "RawFolder":
        """Restrict the zone to folders whose file path checksum differs from that of their ingested files."""
        checksum = F.sum(
            F.conv(F.substring(F.md5("file_path"), 1, CHECKSUM_DIGITS), 16, 10).cast(
                "decimal(28, 0)"
            )
        )
        checksums = dict(
            ingested_df.groupBy(F.regexp_replace("file_path", r"/[^/]*+\z", ""))
            .agg(checksum)
            .collect()
        )
        listing = self._list(source)
        changed = {
            folder: names
            for folder, names in listing
            if checksums.get(folder) != _checksum(folder, names)
        }
        return RawFolder(self._lake, changed)

    def files(self, source: RawSource | None = None) -> DataFrame:
        # The binaryFile format only opens a file if its content column is selected.
        scan = partial(
            self._scan, text=F.col("content").cast("string"), format="binaryFile"
        )
        if source is None:
            unmatched_df = scan(
                self._lake.base,
                ["raw"] if self._lake.files.exists(self._lake.path("raw")) else [],
            )
            for known_source in ALL_SOURCES:
                unmatched_df = unmatched_df.filter(
                    ~known_source.matches(F.col("file_path"))
                )
            return union_all([unmatched_df, *map(self.files, ALL_SOURCES)])

        listing = dict(self._list(source))
        files_df = self._read(source, listing, scan)
        # Spark's readers skip zero-byte files, so add them back from the listing.
        paths = [
            f"{folder}/{name}" for folder, names in listing.items() for name in names
        ]
        paths_df = self._lake.spark.range(1).select(
            F.explode(F.from_json(F.lit(json.dumps(paths)), "array<string>"))
        )
        empty_files_df = paths_df.toDF("file_path").join(
            files_df, "file_path", "left_anti"
        )
        return files_df.union(
            empty_files_df.select("file_path", F.lit(None), F.lit(0), F.lit(""))
        )

    def lines(self, source: RawSource) -> DataFrame:
        line = F.col("value")
        text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
            line
        )
        return self._read(
            source,
            dict(self._list(source)),
            partial(self._scan, text=text, format="text", lineSep="\n"),
        )

    def _list(self, source: RawSource) -> Iterator[tuple[str, list[str]]]:
        """Yield each folder that contains files of the source, along with their names."""
        if self._listing is not None:
            yield from self._listing.items()
            return
        folder_pattern, _, name_pattern = source.pattern.rpartition("/")
        for folder in self._lake.files.matching(self._lake.base, folder_pattern):
            if names := self._lake.files.matching(
                self._lake.path(folder), name_pattern
            ):
                yield folder, names

    def _read(
        self,
        source: RawSource,
        listing: Mapping[str, list[str]],
        scan: Callable[..., DataFrame],
    ) -> DataFrame:
        df = scan(self._lake.base, list(listing))
        if hidden_files := [
            (folder, name)
            for folder, names in listing.items()
            for name in names
            if is_hidden(name)
        ]:
            # Spark's readers skip hidden files, so read temporary copies whose names have a one-letter prefix.
            scratch_folder = create_scratch_folder(self._lake.spark, "raw")
            for folder, name in hidden_files:
                self._lake.files.copy(
                    self._lake.path(f"{folder}/{name}"),
                    f"{scratch_folder}/{folder}/v{name}",
                )
            hidden_df = scan(
                scratch_folder, sorted({folder for folder, _ in hidden_files})
            )
            df = df.union(
                hidden_df.withColumn(
                    "file_path", F.regexp_replace("file_path", r"/v(?=[^/]*+\z)", "/")
                )
            )
        return df.filter(source.matches(F.col("file_path")))

    def _scan(
        self, base: str, folders: list[str], text: Column, **options: str
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self._lake.spark, FILE_TEXTS)
        # Spark reports paths as URIs, where "+" is literal and must not be decoded as a space.
        full_path = F.url_decode(
            F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
        )
        paths = [escape_glob(f"{base}/{folder}") for folder in folders]
        return self._lake.spark.read.load(
            paths, recursiveFileLookup="true", **options
        ).select(
            F.substr(full_path, F.lit(len(base) + 2)).alias("file_path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("_metadata.file_size").alias("size_bytes"),
            text.alias("text"),
        )


def read_published(lake: Lake, source: RawSource) -> DataFrame:
    """Read the snapshots written by the ingest jobs, prepending a ``run_stamp`` column extracted from the file path.

    These files are well-formed, so Spark's built-in readers suffice. Use ``parse_records`` for untrusted files.
    """
    folder = lake.path(source.folder)
    if not lake.files.exists(folder):
        return create_empty_df(
            lake.spark,
            schemas.columns(schemas.columns(run_stamp=schemas.TEXT), source.schema),
        )
    reader = lake.spark.read.options(
        recursiveFileLookup=True, multiLine=True, mode="FAILFAST"
    )
    if source.layout is FileFormat.CSV:
        header_schema = schemas.columns(
            **dict.fromkeys(source.header.split(","), schemas.TEXT)
        )
        df = (
            reader.schema(header_schema).options(header=True, **CSV_OPTIONS).csv(folder)
        )
    else:
        df = reader.schema(source.schema).json(folder)
    run_stamp = F.regexp_extract(
        "_metadata.file_path", r".*(\d{4}-\d\d-\d\dT\d{6}Z)", 1
    )
    return df.select(run_stamp, "*").toDF("run_stamp", *source.schema.names)


def parse_records(text_df: DataFrame, source: RawSource) -> DataFrame:
    """Parse ``text_df`` into one row per record, with its raw ``text`` and a ``record`` struct of string fields.

    A malformed file or line is kept as a single row with its full text and a null ``record``.
    """
    if source.layout is FileFormat.JSON_ARRAY:
        text_df = text_df.withColumn(
            "text", F.explode(_split_json_array(F.col("text")))
        )
    parse_fields = line_fields if source.layout is FileFormat.CSV else object_fields
    return text_df.withColumn(
        "record", evaluate_once(parse_fields(F.col("text"), source.schema.names))
    )


def cast_fields(record: Column, schema: StructType) -> list[Column]:
    """Cast a struct's string fields to their declared types. An invalid field becomes null without affecting others."""
    return [
        parse_as(record[field.name], field.dataType).alias(field.name)
        for field in schema
    ]


def _split_json_array(text: Column) -> Column:
    """Split a JSON array of objects into items. Other text is kept whole, to be parsed as one object or rejected."""
    return bind_once(
        array_items(text),
        lambda items: F.when(
            F.forall(items, lambda item: item.startswith("{")), items
        ).otherwise(F.array(text)),
    )


def _checksum(folder: str, names: list[str]) -> int:
    return sum(
        int(hashlib.md5(f"{folder}/{name}".encode()).hexdigest()[:CHECKSUM_DIGITS], 16)
        for name in names
    )
