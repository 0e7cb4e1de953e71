"""OpenStreetMap PBF extracts as an element table, read in parallel by block.

A PBF file is a series of blocks: a 4-byte big-endian length, a ``BlobHeader`` message (block
type and body size) and a ``Blob`` body holding one zlib-compressed (or raw) ``PrimitiveBlock``.
Every block has its own string table, so blocks decode independently.

The header of each data block starts with the same nine bytes.  Spark's text source takes them as
its line separator, so it cuts files of any size into splits and hands out one block a record,
from every file system that Spark can read.  Nothing scans a file for its blocks beforehand.
Tasks decode their blocks and yield one Arrow batch per block with the element table's columns:
``element_type, id, version, changeset, uid, ts, visible, lon, lat, tags, nds``.  Coordinates are
kept for nodes only, way node lists for ways; relation members are not kept.

Usage::

    elements = read_osm(spark, "s3a://maps/extracts/")   # a file, folder or glob
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ELEMENT_SCHEMA_DDL = (
    "element_type string, id bigint, version int, changeset bigint, uid bigint, ts timestamp, "
    "visible boolean, lon double, lat double, tags map<string,string>, nds array<bigint>"
)
# How the header of every data block starts: field 1, of 7 bytes, with the block's type.
BLOCK_MARK = "\n\x07OSMData"

# ----------------------------------------------------------------------------- message types
# Field numbers of the published PBF format (fileformat.proto and osmformat.proto), as
# (name, number, type, label, message type, packed).  Types: int32 5, int64 3, uint32 13,
# sint32 17, sint64 18, bool 8, string 9, bytes 12, message 11.  Labels: optional 1, repeated 3.
_MESSAGES = {
    "Blob": [
        ("raw", 1, 12, 1, None, False),
        ("raw_size", 2, 5, 1, None, False),
        ("zlib_data", 3, 12, 1, None, False),
    ],
    "BlobHeader": [
        ("type", 1, 9, 1, None, False),
        ("indexdata", 2, 12, 1, None, False),
        ("datasize", 3, 5, 1, None, False),
    ],
    "HeaderBlock": [
        ("required_features", 4, 9, 3, None, False),
        ("optional_features", 5, 9, 3, None, False),
        ("writingprogram", 16, 9, 1, None, False),
    ],
    "StringTable": [("s", 1, 12, 3, None, False)],
    "Info": [
        ("version", 1, 5, 1, None, False),
        ("timestamp", 2, 3, 1, None, False),
        ("changeset", 3, 3, 1, None, False),
        ("uid", 4, 5, 1, None, False),
        ("user_sid", 5, 13, 1, None, False),
        ("visible", 6, 8, 1, None, False),
    ],
    "DenseInfo": [
        ("version", 1, 5, 3, None, True),
        ("timestamp", 2, 18, 3, None, True),
        ("changeset", 3, 18, 3, None, True),
        ("uid", 4, 17, 3, None, True),
        ("user_sid", 5, 17, 3, None, True),
        ("visible", 6, 8, 3, None, True),
    ],
    "Node": [
        ("id", 1, 18, 1, None, False),
        ("keys", 2, 13, 3, None, True),
        ("vals", 3, 13, 3, None, True),
        ("info", 4, 11, 1, "Info", False),
        ("lat", 8, 18, 1, None, False),
        ("lon", 9, 18, 1, None, False),
    ],
    "DenseNodes": [
        ("id", 1, 18, 3, None, True),
        ("denseinfo", 5, 11, 1, "DenseInfo", False),
        ("lat", 8, 18, 3, None, True),
        ("lon", 9, 18, 3, None, True),
        ("keys_vals", 10, 5, 3, None, True),
    ],
    "Way": [
        ("id", 1, 3, 1, None, False),
        ("keys", 2, 13, 3, None, True),
        ("vals", 3, 13, 3, None, True),
        ("info", 4, 11, 1, "Info", False),
        ("refs", 8, 18, 3, None, True),
    ],
    "Relation": [
        ("id", 1, 3, 1, None, False),
        ("keys", 2, 13, 3, None, True),
        ("vals", 3, 13, 3, None, True),
        ("info", 4, 11, 1, "Info", False),
        ("roles_sid", 8, 5, 3, None, True),
        ("memids", 9, 18, 3, None, True),
        ("types", 10, 5, 3, None, True),
    ],
    "PrimitiveGroup": [
        ("nodes", 1, 11, 3, "Node", False),
        ("dense", 2, 11, 1, "DenseNodes", False),
        ("ways", 3, 11, 3, "Way", False),
        ("relations", 4, 11, 3, "Relation", False),
    ],
    "PrimitiveBlock": [
        ("stringtable", 1, 11, 1, "StringTable", False),
        ("primitivegroup", 2, 11, 3, "PrimitiveGroup", False),
        ("granularity", 17, 5, 1, None, False),
        ("date_granularity", 18, 5, 1, None, False),
        ("lat_offset", 19, 3, 1, None, False),
        ("lon_offset", 20, 3, 1, None, False),
    ],
}
# Defaults the format gives to absent fields.
_DEFAULTS = {("PrimitiveBlock", "granularity"): "100", ("PrimitiveBlock", "date_granularity"): "1000",
             ("Info", "version"): "-1"}


def _build_messages() -> dict:
    fdp = descriptor_pb2.FileDescriptorProto(name="chargeatlas_osmpbf.proto", package="chargeatlas.osmpbf", syntax="proto2")
    for name, fields in _MESSAGES.items():
        m = fdp.message_type.add(name=name)
        for fname, number, ftype, label, type_name, packed in fields:
            f = m.field.add(name=fname, number=number, type=ftype, label=label)
            if type_name:
                f.type_name = f".chargeatlas.osmpbf.{type_name}"
            if packed:
                f.options.packed = True
            if (name, fname) in _DEFAULTS:
                f.default_value = _DEFAULTS[(name, fname)]
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return {n: message_factory.GetMessageClass(pool.FindMessageTypeByName(f"chargeatlas.osmpbf.{n}")) for n in _MESSAGES}


MESSAGES = _build_messages()

# ----------------------------------------------------------------------------- decoding

_ARROW_SCHEMA = pa.schema(
    [
        ("element_type", pa.string()),
        ("id", pa.int64()),
        ("version", pa.int32()),
        ("changeset", pa.int64()),
        ("uid", pa.int64()),
        ("ts", pa.timestamp("us", tz="UTC")),
        ("visible", pa.bool_()),
        ("lon", pa.float64()),
        ("lat", pa.float64()),
        ("tags", pa.map_(pa.string(), pa.string())),
        ("nds", pa.list_(pa.int64())),
    ]
)


def _blob_bytes(data: bytes) -> bytes:
    blob = MESSAGES["Blob"].FromString(data)
    if blob.HasField("raw"):
        return blob.raw
    if blob.HasField("zlib_data"):
        return zlib.decompress(blob.zlib_data)
    raise ValueError("unsupported PBF blob compression")


class _Rows:
    """Column buffers for one block."""

    def __init__(self):
        self.cols = {f.name: [] for f in _ARROW_SCHEMA}

    def add(self, etype, eid, info, lon, lat, tags, nds, ts_unit):
        c = self.cols
        c["element_type"].append(etype)
        c["id"].append(eid)
        c["version"].append(info.version if info is not None and info.version >= 0 else None)
        c["changeset"].append(info.changeset if info is not None else None)
        c["uid"].append(info.uid if info is not None else None)
        c["ts"].append(info.timestamp * ts_unit if info is not None else None)
        visible = info.visible if info is not None and info.HasField("visible") else True
        c["visible"].append(visible)
        c["lon"].append(lon if visible else None)
        c["lat"].append(lat if visible else None)
        c["tags"].append(tags if (tags or visible) and tags is not None and len(tags) else None)
        c["nds"].append(nds)

    def batch(self) -> pa.RecordBatch:
        c = dict(self.cols)
        c["tags"] = [list(t.items()) if t is not None else None for t in c["tags"]]
        return pa.RecordBatch.from_pydict(c, schema=_ARROW_SCHEMA)


def decode_block(payload: bytes) -> pa.RecordBatch:
    """All elements of one ``PrimitiveBlock`` as an Arrow batch."""
    block = MESSAGES["PrimitiveBlock"].FromString(payload)
    strings = [s.decode("utf-8") for s in block.stringtable.s]
    gran, lat_off, lon_off = block.granularity, block.lat_offset, block.lon_offset
    ts_unit = block.date_granularity * 1000  # microseconds per timestamp unit
    rows = _Rows()

    def coord(offset, value):
        return (offset + gran * value) / 1e9

    for group in block.primitivegroup:
        for node in group.nodes:
            tags = {strings[k]: strings[v] for k, v in zip(node.keys, node.vals)}
            info = node.info if node.HasField("info") else None
            rows.add("node", node.id, info, coord(lon_off, node.lon), coord(lat_off, node.lat), tags, None, ts_unit)
        if group.HasField("dense"):
            _decode_dense(group.dense, strings, gran, lat_off, lon_off, ts_unit, rows)
        for way in group.ways:
            tags = {strings[k]: strings[v] for k, v in zip(way.keys, way.vals)}
            info = way.info if way.HasField("info") else None
            nds = np.cumsum(np.asarray(way.refs, dtype=np.int64)).tolist() if len(way.refs) else None
            rows.add("way", way.id, info, None, None, tags, nds, ts_unit)
        for rel in group.relations:
            tags = {strings[k]: strings[v] for k, v in zip(rel.keys, rel.vals)}
            info = rel.info if rel.HasField("info") else None
            rows.add("relation", rel.id, info, None, None, tags, None, ts_unit)
    return rows.batch()


class _DenseInfoRow:
    __slots__ = ("version", "timestamp", "changeset", "uid", "visible", "_has_visible")

    def HasField(self, name):
        return self._has_visible


def _decode_dense(dense, strings, gran, lat_off, lon_off, ts_unit, rows):
    ids = np.cumsum(np.asarray(dense.id, dtype=np.int64))
    lats = (lat_off + gran * np.cumsum(np.asarray(dense.lat, dtype=np.int64))) / 1e9
    lons = (lon_off + gran * np.cumsum(np.asarray(dense.lon, dtype=np.int64))) / 1e9
    di = dense.denseinfo if dense.HasField("denseinfo") else None
    if di is not None:
        versions = list(di.version)
        stamps = np.cumsum(np.asarray(di.timestamp, dtype=np.int64)).tolist()
        changesets = np.cumsum(np.asarray(di.changeset, dtype=np.int64)).tolist()
        uids = np.cumsum(np.asarray(di.uid, dtype=np.int64)).tolist()
        visible = list(di.visible)
    kv = dense.keys_vals
    pos = 0
    for i in range(len(ids)):
        tags = {}
        while pos < len(kv) and kv[pos] != 0:
            tags[strings[kv[pos]]] = strings[kv[pos + 1]]
            pos += 2
        pos += 1
        info = None
        if di is not None:
            info = _DenseInfoRow()
            info.version, info.timestamp = versions[i], stamps[i]
            info.changeset, info.uid = changesets[i], uids[i]
            info._has_visible = bool(visible)
            info.visible = visible[i] if visible else True
        rows.add("node", int(ids[i]), info, float(lons[i]), float(lats[i]), tags, None, ts_unit)


def whole_blocks(content: bytes) -> Iterator[bytes]:
    """The data blocks of a file's bytes; a last block that is cut short is left out."""
    pos = 0
    while pos + 4 <= len(content):
        (size,) = struct.unpack_from(">I", content, pos)
        if pos + 4 + size > len(content):
            return
        header = MESSAGES["BlobHeader"].FromString(content[pos + 4:pos + 4 + size])
        body, pos = pos + 4 + size, pos + 4 + size + header.datasize
        if header.type == "OSMData" and pos <= len(content):
            yield _blob_bytes(content[body:pos])


def read_contents(files: DataFrame, filters: dict[str, list[str]]) -> DataFrame:
    """Elements of PBF files held in the binary column ``content``.

    Only elements with a listed tag value keep their tags and position.  The others come as bare
    versions, so that a later version without the tag still hides an earlier one with it.
    """
    names = ["element_type", "id", "version", "ts", "visible", "lon", "lat", "tags"]
    wanted = {k: frozenset(v) for k, v in filters.items()}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                for block in whole_blocks(content.as_py()):
                    rows = decode_block(block).select(names)
                    match = pa.array([i if any(k in wanted and v in wanted[k] for k, v in tags or ()) else None
                                      for i, tags in enumerate(rows["tags"].to_pylist())], pa.int64())
                    yield pa.RecordBatch.from_arrays([*(rows[c] for c in names[:5]), *(rows[c].take(match) for c in names[5:])], names=names)

    return files.select("content").mapInArrow(
        decode, "element_type string, id long, version int, ts timestamp, visible boolean, lon double, lat double, tags map<string,string>")


# ----------------------------------------------------------------------------- reading files


def _varint(data: bytes, pos: int) -> tuple[int, int]:
    """The variable-length number at ``pos``, and the position after it."""
    value = shift = 0
    while True:
        byte = data[pos]
        value, shift, pos = value | (byte & 0x7F) << shift, shift + 7, pos + 1
        if byte < 0x80:
            return value, pos


def block_body(record: bytes) -> bytes | None:
    """The data block in what follows a block mark; None for what comes before a file's first mark.

    A record holds the rest of the block's header, its body and the length of the next header.
    """
    if record[:2] in (b"", b"\0\0"):  # the length of a first header, which is under 64 KiB
        return None
    pos = 0
    if record[pos] == 0x12:  # optional index data
        size, pos = _varint(record, 1)
        pos += size
    if record[pos:pos + 1] != b"\x18":
        raise ValueError("not a PBF data block: its header states no size")
    size, pos = _varint(record, pos + 1)
    if pos + size > len(record):
        raise ValueError("a PBF data block is cut short, or is uncompressed and holds the mark of a block's header")
    return _blob_bytes(record[pos:pos + size])


def read_osm(spark: SparkSession, path: str) -> DataFrame:
    """Elements of the ``.pbf`` file(s) at ``path``: a file, folder or glob on any file system Spark reads.

    ``spark.sql.files.maxPartitionBytes`` sets how much of a file one task decodes.  A file that is
    cut short within a block stops the job with an error.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in batch["record"]:
                body = block_body(record.as_py())
                if body is not None:
                    yield decode_block(body)

    records = spark.read.option("lineSep", BLOCK_MARK).option("pathGlobFilter", "*.pbf").text(path)
    return records.select(F.col("value").cast("binary").alias("record")).mapInArrow(decode, ELEMENT_SCHEMA_DDL)
