"""ZIP decoding, which Spark doesn't support natively. These generators run on executors and stream archive members."""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 8 * 2**20
BLOCK_CHARACTERS = 256 * 2**10
_BATCH_ROWS = 10_000

# Exceptions the standard library raises for truncated, corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _iter_chunks(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> Iterator[bytes]:
    with archive.open(member) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk


def _open_verified_archive(
    data: bytes, deferred_members: Sequence[str]
) -> zipfile.ZipFile:
    """Open an archive and verify its members' checksums. `deferred_members` are verified when the caller reads them."""
    archive = zipfile.ZipFile(io.BytesIO(data))
    if not archive.infolist():
        raise zipfile.BadZipFile("no member")
    for member in archive.infolist():
        if member.filename not in deferred_members or member is not archive.getinfo(
            member.filename
        ):
            for _ in _iter_chunks(archive, member):
                pass
    return archive


def _compute_size_and_digest(chunks: Iterator[bytes]) -> tuple[int, str]:
    size, digest = 0, hashlib.sha256()
    for chunk in chunks:
        size += len(chunk)
        digest.update(chunk)
    return size, digest.hexdigest()


def member_chunks(data: bytes) -> Iterator[tuple]:
    """Yield (member_no, name, size, sha256, status, chunk_no, content); a corrupt or empty archive yields one row."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
        members = [
            (member, *_compute_size_and_digest(_iter_chunks(archive, member)))
            for member in archive.infolist()
        ]
    except _CORRUPT_ARCHIVE_ERRORS:
        members = []
    if not members:
        yield 0, None, None, None, "unreadable", 0, None
    for member_no, (member, size, digest) in enumerate(members, start=1):
        for chunk_no, content in enumerate(
            _iter_chunks(archive, member) if size else [b""]
        ):
            yield member_no, member.orig_filename, size, digest, "ok", chunk_no, content


def member_text(name: str, data: bytes) -> Iterator[tuple]:
    """Yield the full text of member `name`, or nothing if it is missing, isn't UTF-8 or the archive is corrupt."""
    try:
        text = _open_verified_archive(data, [name]).read(name).decode("utf-8-sig")
    except (KeyError, *_CORRUPT_ARCHIVE_ERRORS):
        return
    yield (text,)


def _iter_csv_blocks(
    archive: zipfile.ZipFile, dataset: str
) -> Iterator[tuple[int, str]]:
    """Split `<dataset>.csv` into blocks at unquoted line breaks, yielding (index of first record, block)."""
    first_record = 0
    with io.TextIOWrapper(
        archive.open(f"{dataset}.csv"), encoding="utf-8-sig", newline="\n"
    ) as stream:
        while text := stream.read(BLOCK_CHARACTERS):
            parts, quote_count = [text], text.count('"')
            while (quote_count % 2 or not parts[-1].endswith("\n")) and (
                line := stream.readline()
            ):
                parts.append(line)
                quote_count += line.count('"')
            block = "".join(parts)
            yield first_record, block
            unquoted_text = "".join(block.split('"')[::2])
            first_record += unquoted_text.count("\n")


def dataset_blocks(datasets: Sequence[str], data: bytes) -> Iterator[tuple]:
    """Yield (dataset, problem, first_record, block) for an archive's CSV members. An empty member yields one block.

    Corruption may be detected after some blocks have been yielded. It is reported with `first_record` -1, so it sorts
    before any errors it causes.
    """
    try:
        archive = _open_verified_archive(
            data, [f"{dataset}.csv" for dataset in datasets]
        )
        for dataset in datasets:
            try:
                blocks = _iter_csv_blocks(archive, dataset)
                yield dataset, None, *next(blocks, (0, ""))
                for first_record, block in blocks:
                    yield dataset, None, first_record, block
            except KeyError:
                yield dataset, "member is missing", 0, ""
            except UnicodeDecodeError:
                yield dataset, "not UTF-8", 0, ""
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield None, f"not an intact ZIP: {error}", -1, ""


def unpack_archives(
    archives: DataFrame,
    decode: Callable[[bytes], Iterator[tuple]],
    decoded_schema: StructType,
) -> DataFrame:
    """Expand `zip_bytes` into the rows that `decode` yields for it, passing the other columns through.

    The last value of a decoded row is its payload. Rows are emitted in Arrow batches of bounded size, so task memory
    doesn't grow with an archive's uncompressed size.
    """
    passthrough_fields = [
        field for field in archives.schema if field.name != "zip_bytes"
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    arrow_fields = list(to_arrow_schema(decoded_schema))

    def build_output_batch(
        input_batch: pa.RecordBatch, rows: list[tuple]
    ) -> pa.RecordBatch:
        input_indices, *columns = zip(*rows)
        output_batch = input_batch.select(passthrough_cols).take(list(input_indices))
        for field, values in zip(arrow_fields, columns):
            output_batch = output_batch.append_column(
                field, pa.array(values, field.type)
            )
        return output_batch

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            rows, payload_size = [], 0
            for input_index, data in enumerate(input_batch["zip_bytes"]):
                for row in decode(data.as_py()):
                    rows.append((input_index, *row))
                    payload_size += len(row[-1] or "")
                    if len(rows) >= _BATCH_ROWS or payload_size >= CHUNK_BYTES:
                        yield build_output_batch(input_batch, rows)
                        rows, payload_size = [], 0
            if rows:
                yield build_output_batch(input_batch, rows)

    return archives.mapInArrow(
        decode_batches, StructType([*passthrough_fields, *decoded_schema])
    )
