"""Map extracts in the PBF format, read in splits by way of a URI."""

import struct
import zlib

import pytest

from chargeatlas.sources.pbf import MESSAGES, read_osm


def _block(kind: str, payload: bytes, raw: bool = False, index: bytes | None = None) -> bytes:
    blob = MESSAGES["Blob"](raw=payload) if raw else MESSAGES["Blob"](raw_size=len(payload), zlib_data=zlib.compress(payload))
    body = blob.SerializeToString()
    header = MESSAGES["BlobHeader"](type=kind, datasize=len(body), indexdata=index).SerializeToString()
    return struct.pack(">I", len(header)) + header + body


def _nodes(ids, name: str = "made up") -> bytes:
    """A block of nodes, invented for the test."""
    block = MESSAGES["PrimitiveBlock"]()
    block.stringtable.s.extend([b"", b"name", name.encode()])
    group = block.primitivegroup.add()
    for i in ids:
        group.nodes.add(id=i, lat=i * 10, lon=-i * 10, keys=[1], vals=[2])
    return block.SerializeToString()


def _write(path, *blocks: bytes) -> None:
    path.write_bytes(_block("OSMHeader", MESSAGES["HeaderBlock"](writingprogram="test").SerializeToString()) + b"".join(blocks))


@pytest.mark.parametrize("split", [7, 64, 1000, 1 << 20])
def test_every_block_is_read_once_wherever_splits_fall(spark, tmp_path, split):
    blocks = [_block("OSMData", _nodes(range(n * 20, n * 20 + 20)), raw=n % 3 == 0, index=b"\x18\x01" if n % 2 else None) for n in range(12)]
    _write(tmp_path / "a.osm.pbf", *blocks[:7])
    (tmp_path / "b.pbf").write_bytes(b"".join(blocks[7:]))  # no header block
    (tmp_path / "notes.txt").write_text("not an extract")
    keys = {"spark.sql.files.maxPartitionBytes": str(split), "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        rows = read_osm(spark, tmp_path.as_uri()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(r.id for r in rows) == list(range(240))
    assert all(r.tags == {"name": "made up"} and r.lat == pytest.approx(r.id * 1e-6) for r in rows)


def test_empty_and_cut_files(spark, tmp_path):
    _write(tmp_path / "empty.pbf")
    assert read_osm(spark, (tmp_path / "empty.pbf").as_uri()).count() == 0
    _write(tmp_path / "cut.pbf", _block("OSMData", _nodes(range(50)))[:-5])
    with pytest.raises(Exception, match="cut short"):
        read_osm(spark, (tmp_path / "cut.pbf").as_uri()).count()


def test_raw_block_that_holds_the_mark_is_not_read_in_part(spark, tmp_path):
    _write(tmp_path / "raw.pbf", _block("OSMData", _nodes(range(5), "OSMData"), raw=True))
    with pytest.raises(Exception, match="holds the mark"):
        read_osm(spark, (tmp_path / "raw.pbf").as_uri()).count()
    _write(tmp_path / "packed.pbf", _block("OSMData", _nodes(range(5), "OSMData")))
    assert read_osm(spark, (tmp_path / "packed.pbf").as_uri()).count() == 5
