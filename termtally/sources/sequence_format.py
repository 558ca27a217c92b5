"""Parse a plain or compressed Hadoop SequenceFile with Text keys and IntWritable counts."""

import bz2
import io
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa

Record = tuple[bytes, int]
Decompressor = Callable[[bytes], bytes]

# Magic bytes and format version 6, followed by the key and value class names.
_HEADER = b"SEQ\x06\x19org.apache.hadoop.io.Text\x20org.apache.hadoop.io.IntWritable"
_SYNC_ESCAPE = b"\xff\xff\xff\xff"
_SYNC_MARKER_BYTES = 16
_COUNT_BYTES = 4
# Cap record and block sizes so that a corrupt length field cannot exhaust a task's memory.
_MAX_PART_BYTES = 1 << 28


class InvalidSequenceFileError(Exception):
    """Raised when a file cannot be parsed. The message is the rejection reason."""


def read_count_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the key and count of each record, buffering one record or block at a time.

    Raises:
        InvalidSequenceFileError: With ``not_a_count_file``, ``unknown_codec``, ``cut_short`` or
            ``corrupt_record``. The supported codecs are zlib, gzip, bzip2 and Snappy.
    """
    if stream.read(len(_HEADER)) != _HEADER:
        raise InvalidSequenceFileError("not_a_count_file")
    reader = _FieldReader(stream, "cut_short")
    is_compressed, is_block_compressed = reader.take(2)
    decompress = _CODECS.get(reader.text()) if is_compressed else bytes
    if decompress is None:
        raise InvalidSequenceFileError("unknown_codec")
    n_metadata_entries = int.from_bytes(reader.take(4), "big")
    for _ in range(2 * n_metadata_entries):
        reader.text()
    sync_marker = reader.take(_SYNC_MARKER_BYTES)
    while prefix := stream.read(4):
        at_sync = (
            reader.take(4, prefix) == _SYNC_ESCAPE
            and reader.take(_SYNC_MARKER_BYTES) == sync_marker
        )
        if is_block_compressed:
            _require_valid_record(at_sync)
            yield from _read_block(reader, decompress)
        elif not at_sync:
            record_size, key_size = struct.unpack(">ii", reader.take(8, prefix))
            _require_valid_record(0 < key_size < record_size)
            record = reader.take(record_size)
            yield _parse_key(record[:key_size]), _count(decompress(record[key_size:]))


class _FieldReader:
    """Reads binary fields from a stream, raising with `eof_reason` if a field is truncated."""

    def __init__(self, stream: BinaryIO, eof_reason: str = "corrupt_record") -> None:
        self._stream, self._fault = stream, eof_reason

    def take(self, size: int, prefix: bytes = b"") -> bytes:
        _require_valid_record(size < _MAX_PART_BYTES)
        if len(data := prefix + self._stream.read(size - len(prefix))) < size:
            raise InvalidSequenceFileError(self._fault)
        return data

    def size(self) -> int:
        """Read a non-negative Hadoop VInt: one byte below 128, or a length byte and the value."""
        first_byte = self.take(1)[0]
        _require_valid_record(first_byte < 0x90)
        return (
            first_byte
            if first_byte < 0x80
            else int.from_bytes(self.take(0x90 - first_byte), "big")
        )

    def text(self) -> bytes:
        return self.take(self.size())

    def require_end(self) -> None:
        _require_valid_record(not self._stream.read(1))


def _read_block(reader: _FieldReader, decompress: Decompressor) -> Iterator[Record]:
    n_records = reader.size()
    # Skip the two length buffers: keys are length-prefixed and counts are fixed-width.
    _, compressed_keys, _, compressed_counts = (reader.text() for _ in range(4))
    key_reader = _FieldReader(io.BytesIO(decompress(compressed_keys)))
    counts = decompress(compressed_counts)
    _require_valid_record(len(counts) == n_records * _COUNT_BYTES)
    for (count,) in struct.iter_unpack(">i", counts):
        yield key_reader.text(), count
    key_reader.require_end()


def _parse_key(data: bytes) -> bytes:
    if len(data) - 1 == data[0] < 0x80:
        return data[1:]
    reader = _FieldReader(io.BytesIO(data))
    key = reader.text()
    reader.require_end()
    return key


def _count(data: bytes) -> int:
    _require_valid_record(len(data) == _COUNT_BYTES)
    return int.from_bytes(data, "big", signed=True)


def _require_valid_record(is_valid: bool) -> None:
    if not is_valid:
        raise InvalidSequenceFileError("corrupt_record")


def _decompress_stream(new_decoder: Callable, data: bytes) -> bytes:
    decoder = new_decoder()
    try:
        decompressed = decoder.decompress(data, _MAX_PART_BYTES)
    except (OSError, zlib.error) as error:
        raise InvalidSequenceFileError("corrupt_record") from error
    _require_valid_record(decoder.eof)
    return decompressed


def _decompress_snappy(data: bytes) -> bytes:
    """Decompress Hadoop Snappy frames: an uncompressed size, then length-prefixed raw chunks."""
    stream = io.BytesIO(data)
    decompressed = bytearray()
    reader = _FieldReader(stream)
    while prefix := stream.read(4):
        frame_end = len(decompressed) + int.from_bytes(reader.take(4, prefix), "big")
        _require_valid_record(frame_end < _MAX_PART_BYTES)
        while len(decompressed) < frame_end:
            chunk = reader.take(int.from_bytes(reader.take(4), "big"))
            size = _snappy_uncompressed_size(chunk)
            _require_valid_record(0 < size <= frame_end - len(decompressed))
            try:
                decompressed += pa.decompress(chunk, size, "snappy", asbytes=True)
            except OSError as error:
                raise InvalidSequenceFileError("corrupt_record") from error
    return bytes(decompressed)


def _snappy_uncompressed_size(chunk: bytes) -> int:
    """Decode the uncompressed size from the little-endian varint at the start of a chunk."""
    size = 0
    for index, byte in enumerate(chunk[:5]):
        size |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            break
    return size


_INFLATE = partial(_decompress_stream, zlib.decompressobj)
_GUNZIP = partial(_decompress_stream, partial(zlib.decompressobj, 16 + zlib.MAX_WBITS))
# Decompressors keyed by Hadoop codec class name.
_CODECS: dict[bytes, Decompressor] = {
    b"org.apache.hadoop.io.compress.BZip2Codec": partial(
        _decompress_stream, bz2.BZ2Decompressor
    ),
    b"org.apache.hadoop.io.compress.DefaultCodec": _INFLATE,
    b"org.apache.hadoop.io.compress.DeflateCodec": _INFLATE,
    b"org.apache.hadoop.io.compress.GzipCodec": _GUNZIP,
    b"org.apache.hadoop.io.compress.SnappyCodec": _decompress_snappy,
}
