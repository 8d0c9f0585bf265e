"""Read and write WACZ packages: ZIP files with WARC members stored uncompressed alongside their CDXJ indexes.

Packages are read in place, without extraction. The ZIP central directory locates each member and the index locates
each record within it, so any task can fetch consecutive records with a single range read, and a large package can be
read by many tasks in parallel.
"""

import gzip
import io
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squallcast.llm.batches import MAX_BATCH_BYTES, map_rows
from squallcast.llm.storage import materialize
from squallcast.llm.warc_records import (
    RECORD_SCHEMA,
    Record,
    encode_base32,
    format_record,
    format_index_line,
    parse_record,
    scan_records,
)
from squallcast.llm.zip_directory import (
    DEFLATED,
    STORED,
    Member,
    iter_members,
    read_range,
)
from squallcast.operators.skew import MAX_BROADCAST_ROWS, skew_aware_join
from squallcast.sources.filesystem import (
    list_names,
    resolve_hadoop_path,
    qualify_path,
    resolve_arrow_path,
)

# Capped because each write task holds a package's entire index in memory.
RECORDS_PER_PACKAGE = 200_000

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")


def write_packages(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    records_per_package: int = RECORDS_PER_PACKAGE,
) -> DataFrame:
    """Write each page's ``html`` as a WARC record and return each package's ``path`` and ``records`` count.

    ``output_dir`` must be new or empty. Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest
    ``page_id`` is written as the response and the others as revisits of it. Each package is written to a temporary
    file and renamed once complete, and a retried task writes the same packages.

    Null ``html`` becomes an empty payload, and a null ``url`` round-trips as null. Duplicate rows are all written. A
    row with a null ID is a response only if no row with an ID shares its payload. Pages are never truncated, other
    columns are ignored, and empty input produces no packages.
    """
    spark = pages_df.sparkSession
    if list_names(spark, output_dir):
        raise FileExistsError(f"The folder for the packages is not empty: {output_dir}")
    fs, hadoop_path = resolve_hadoop_path(spark, output_dir)
    fs.mkdirs(hadoop_path)
    output_dir, date = (
        qualify_path(spark, output_dir),
        f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )

    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    payloads_df = pages_df.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("sha1"),
    )
    digests_df = materialize(
        payloads_df.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "sha1"
        )
    )
    originals_df = digests_df.groupBy("sha1").agg(
        F.min("page_id").alias("original_id"), F.count("*").alias("copies")
    )
    join_key = F.struct("page_id", "sha1").alias("key")
    revisits_df = materialize(
        skew_aware_join(
            digests_df, originals_df.where("copies > 1"), ["sha1"], "page_id", "inner"
        )
        .where(~F.col("page_id").eqNullSafe(F.col("original_id")))
        .select(join_key, "original_id")
        .distinct()
    )
    # Broadcast the revisits when they are small enough, to avoid shuffling the payloads.
    revisits_df = revisits_df.hint(
        "broadcast" if revisits_df.count() <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )
    records_df = (
        payloads_df.select(join_key, "url", "payload")
        .join(revisits_df, "key", "left")
        .select(
            "key.*",
            "url",
            F.when(F.col("original_id").isNull(), F.col("payload")),
            "original_id",
        )
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for package_idx, first_row in zip(count(), rows):
            path = f"{output_dir}/pages-{TaskContext.get().partitionId():06d}-{package_idx:04d}.wacz"
            yield path, _write_package(
                path, chain([first_row], islice(rows, records_per_package - 1)), date
            )

    return materialize(
        map_rows(records_df, write_partition, "path string, records long")
    )


def list_packages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of each ``.wacz`` or ``.zip`` file in ``input_dir`` without reading its content."""
    options = {"pathGlobFilter": "*.{wacz,zip}", "recursiveFileLookup": True}
    return spark.read.load(str(input_dir), "binaryFile", **options).select("path")


def read_records(packages_df: DataFrame) -> DataFrame:
    """Read all records from the packages in the ``path`` column, with the fields of ``warc_records.Record``.

    Record offsets come from the indexes. Unindexed archives are first scanned sequentially for record boundaries.

    An unreadable package or record produces a row with its ``path`` and ``error`` instead of failing the job. Null
    paths are skipped, duplicate paths are read once, other columns are ignored, and empty input produces no rows.
    """
    spark = packages_df.sparkSession
    schema = (
        "path string, span long, starts array<long>, sizes array<long>, error string"
    )
    ranges_df = map_rows(
        packages_df.select("path").dropna().distinct(), _locate_records, schema
    )
    # Indexes are sorted by URL, not offset. Co-locate the records of each file span to fetch them in one range read.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    spans_df = ranges_df.repartition(
        num_partitions, "path", "span"
    ).sortWithinPartitions("path", "span")
    return map_rows(
        spans_df, _fetch_records, f"path string, {RECORD_SCHEMA}, error string"
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Add ``payload_bytes`` and ``refers_to`` to the output of ``read_records`` and drop the payload.

    A revisit shares the size and digest of the response it references, and ``refers_to`` is that response's
    ``page_id``. Both added columns are null if the response is not in any of the packages.
    """
    metadata_df = materialize(
        records_df.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    responses_df = (
        metadata_df.where("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.min("page_id").alias("refers_to"),
            F.min("payload_bytes").alias("payload_bytes"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = skew_aware_join(
        metadata_df.where(is_revisit).drop("payload_bytes"),
        responses_df,
        ["refers_to_record"],
        "record_id",
    )
    return metadata_df.where(~is_revisit).unionByName(
        revisits_df, allowMissingColumns=True
    )


def _write_package(path: str, rows: Iterator[tuple], date: str) -> int:
    fs, target_path = resolve_arrow_path(path)
    temp_path = f"{target_path}.{uuid.uuid4().hex}.partial"
    index_lines = []
    offset = 0
    with fs.open_output_stream(temp_path, None, 1 << 20) as stream, zipfile.ZipFile(
        _UnseekableWriter(stream), "w"
    ) as package:
        with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for page_id, sha1, url, payload, original_id in rows:
                digest = encode_base32(sha1)
                size = archive.write(
                    format_record(page_id, url, date, digest, payload, original_id)
                )
                index_lines.append(
                    format_index_line(
                        url, date, digest, _ARCHIVE.rpartition("/")[2], offset, size
                    )
                )
                offset += size
        package.writestr(_INDEX, "".join(sorted(index_lines)))
        resources = [
            {"path": member.filename, "bytes": member.file_size}
            for member in package.infolist()
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    fs.move(temp_path, target_path)
    return len(index_lines)


def _locate_records(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each package's record offsets and sizes, grouped by the ``MAX_BATCH_BYTES`` span they start in."""
    for (path,) in rows:
        fs, fs_path = resolve_arrow_path(path)
        with fs.open_input_file(fs_path) as file:
            try:
                ranges = _record_ranges(file)
                while batch := sorted(islice(ranges, RECORDS_PER_PACKAGE)):
                    for span, span_ranges in groupby(
                        batch, lambda byte_range: byte_range[0] // MAX_BATCH_BYTES
                    ):
                        yield path, span, *map(list, zip(*span_ranges)), None
            except (
                ValueError,
                KeyError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                yield path, -1, [], [], f"{type(error).__name__}: {error}"


def _record_ranges(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Yield each record's file offset and size: indexed records first, then those in unindexed archives."""
    members = list(iter_members(file))
    archives = {
        member.name.rpartition("/")[2]: member
        for member in members
        if ".warc" in member.name
    }
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    unindexed = {
        member.name: member
        for member in members
        if member.name.endswith(_ARCHIVE_SUFFIXES)
    }
    for index in indexes:
        stream = io.BufferedReader(_MemberStream(file, index), 1 << 20)
        for line in gzip.open(stream) if index.name.endswith(".gz") else stream:
            if line.strip() and not line.startswith(b"!"):
                entry = json.loads(line.split(b" ", 2)[-1])
                archive = archives[entry["filename"].rpartition("/")[2]]
                offset = int(entry["offset"])
                size = int(entry["length"])
                if (
                    archive.method != STORED
                    or not 0 <= offset <= offset + size <= archive.size
                ):
                    raise ValueError(
                        f"{archive.name} is not stored, or is shorter than its index says"
                    )
                unindexed.pop(archive.name, None)
                yield archive.start + offset, size
    for archive in unindexed.values():
        if archive.method != STORED:
            raise ValueError(f"{archive.name} is not stored")
        yield from scan_records(
            partial(read_range, file), archive.start, archive.start + archive.size
        )


def _fetch_records(rows: Iterator[tuple]) -> Iterator[tuple]:
    null_record = (None,) * len(Record._fields)
    for (path, _), span_rows in groupby(rows, lambda row: row[:2]):
        ranges = set()
        for _, _, starts, sizes, error in span_rows:
            ranges.update(zip(starts, sizes))
            if error:
                yield path, *null_record, error
        if not ranges:
            continue
        fs, fs_path = resolve_arrow_path(path)
        base_offset = min(ranges)[0]
        with fs.open_input_file(fs_path) as file:
            data = read_range(file, base_offset, max(map(sum, ranges)) - base_offset)
        for start, size in sorted(ranges):
            try:
                yield path, *parse_record(
                    data[start - base_offset : start - base_offset + size]
                ), None
            except ValueError as error:
                yield path, *null_record, f"Record at byte {start}: {error}"


class _MemberStream(io.RawIOBase):
    """A readable stream over a stored or deflated ZIP member, backed by range reads."""

    def __init__(self, file: pa.NativeFile, member: Member):
        if member.method not in (STORED, DEFLATED):
            raise ValueError(f"{member.name} is neither stored nor deflated")
        self._source = file.get_stream(member.start, member.size)
        self._inflater = (
            zlib.decompressobj(-zlib.MAX_WBITS) if member.method == DEFLATED else None
        )

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b"" if self._inflater else self._source.read(len(buffer))
        while self._inflater and not self._inflater.eof and not data:
            compressed = self._inflater.unconsumed_tail or self._source.read(
                len(buffer)
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or data):
                raise EOFError("A deflated member is cut off")
        buffer[: len(data)] = data
        return len(data)


class _UnseekableWriter:
    """An output stream wrapper that hides ``seek``, which object stores lack, so ``zipfile`` writes in one pass."""

    def __init__(self, stream: pa.NativeFile):
        self.write = stream.write
        self.flush = stream.flush
