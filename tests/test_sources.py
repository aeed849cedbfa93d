"""Tests for reading CSV files and archives. All data is synthetic, and any corruption is intentional."""

import io
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from shelfprice.plans import deliveries, streams
from shelfprice.scaling.workspace import materialize
from shelfprice.schemas import STORE_FIELDS
from shelfprice.sources import archives, csv_files, files
from tests.support import by_hand
from tests.support.awkward_tables import write_table
from tests.support.builders import (
    PRODUCT_HEADER,
    STORE_HEADER,
    make_chain_zip,
    june_datetime,
    make_zip_with_bad_checksum,
    make_zip,
)
from tests.support.frames import assert_same_rows, to_sorted_rows


def make_csv_blocks(spark, contents, block_chars=csv_files.BLOCK_CHARS):
    return csv_files.read_csv_blocks(
        spark.createDataFrame(enumerate(contents), "file_id int, content binary"),
        block_chars,
    )


@pytest.mark.parametrize("block_chars", [1, 7, 4096])
def test_parsing_random_text_matches_stdlib_csv_reader(spark, block_chars):
    rng = random.Random(block_chars)
    tokens = [
        '"',
        '"',
        '""',
        "|",
        "|",
        '|"',
        "\n",
        "\r",
        "\r\n",
        "a",
        "ñ",
        " ",
        "\\",
        "\0",
        "\u2028",
        "\x85",
        "\ufeff",
    ]
    headers = [f"{STORE_HEADER}\n"] * 4 + ["", "\n", f'"{STORE_FIELDS[0]}"|']
    contents = [
        "".join(
            [rng.choice(headers), *rng.choices(tokens, k=rng.randrange(40))]
        ).encode()
        for _ in range(500)
    ]
    expected = [
        (file_id, row_no, *record)
        for file_id, content in enumerate(contents)
        for row_no, record in enumerate(by_hand.store_records(content), 1)
    ]
    assert_same_rows(
        csv_files.store_records(
            make_csv_blocks(spark, contents, block_chars), ["file_id"]
        ),
        expected,
    )


def test_get_file_headers_returns_one_row_per_file(spark):
    contents = [
        b"",
        b"\n\n",
        b"a|b",
        b"a\n1\n2\n3\n",
        b"a\n1\n" * 50 + b"\xc3",
        b"\xef\xbb",
    ]
    headers_df = csv_files.get_file_headers(
        make_csv_blocks(spark, contents, block_chars=2)
    )
    assert headers_df.columns == [
        "file_id",
        "status",
        "header",
        "names",
        "chain_column",
    ]
    assert to_sorted_rows(headers_df) == [
        (0, "ok", None, None, None),
        (1, "ok", "", ("",), None),
        (2, "ok", "a|b", ("a", "b"), None),
        (3, "ok", "a", ("a",), None),
        (4, "bad_encoding", None, None, None),
        (5, "bad_encoding", None, None, None),
    ]


def test_parses_field_larger_than_block_size(spark):
    description = 'x"|\n' * 200_000
    content = f'{PRODUCT_HEADER}\n9|1|7|5|"{description.replace(chr(34), chr(34) * 2)}"|B\n9|1|8|5|short|'.encode()
    records_df = csv_files.parse_product_records(
        make_csv_blocks(spark, [content]), ["file_id"]
    )
    assert to_sorted_rows(records_df.select("row_no", "productos_descripcion")) == [
        (1, description),
        (2, "short"),
    ]


def test_list_files_includes_empty_files_and_special_characters_but_skips_hidden_files(
    spark, tmp_path
):
    visible_names = ["empty.zip", "a b/100%25 ñ#?.zip", "a b/deep/er.zip"]
    for name in [*visible_names, ".partial", "_temporary/x.zip", "a b/.x.crc"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"")
    files_df = files.list_files(spark, [str(tmp_path), str(tmp_path / "empty.zip")])
    assert_same_rows(
        csv_files.read_csv_blocks(files_df).select("path"),
        [(f"file:{tmp_path}/{name}",) for name in visible_names],
    )


def test_list_files_raises_on_missing_path(spark, tmp_path):
    with pytest.raises(Exception, match="FileNotFoundError"):
        files.list_files(spark, [str(tmp_path / "absent")]).collect()


@pytest.mark.parametrize("by_path", [True, False])
def test_large_archive_is_read_at_most_twice_and_streamed_in_blocks(
    spark, tmp_path, monkeypatch, by_path
):
    rng = random.Random(0)
    lines = [
        f"9|1|{product_id}|5|{rng.randbytes(40).hex()}|"
        for product_id in range(1, 40_001)
    ]
    content = make_zip(
        {
            "comercio-lista-9.zip": make_chain_zip(lines),
            "comercio-lista-2.zip": make_chain_zip(lines),
        }
    )
    (tmp_path / "feed.zip").write_bytes(content)
    read_log_path = str(tmp_path / "_bytes_read")

    class ByteCountingStream:
        def __init__(self, stream):
            self.stream = stream
            self.is_outer = stream.seek(0, io.SEEK_END) == archive_size

        def __getattr__(self, name):
            return getattr(self.stream, name)

        def read(self, count=-1):
            chunk = self.stream.read(count)
            with open(read_log_path, "a") as file:
                print(len(chunk) * self.is_outer, file=file)
            return chunk

    archive_size = len(content)
    monkeypatch.setattr(
        archives, "ZipFile", lambda stream: zipfile.ZipFile(ByteCountingStream(stream))
    )
    monkeypatch.setattr(archives, "_IN_MEMORY_BYTES", 0)
    monkeypatch.setattr(archives, "_CHECKED_PER_TASK", 1)
    binary_df = spark.createDataFrame(
        [(1, content)], "archive_id bigint, content binary"
    )
    source_df = archives.find_archives(spark, [str(tmp_path)]) if by_path else binary_df
    blocks_df = materialize(
        archives.unpack(
            source_df, archives.inspect_archives(source_df), ["productos.csv"]
        )
    )
    assert 1.4 * archive_size < sum(map(int, open(read_log_path))) < 1.6 * archive_size
    assert blocks_df.count() > 10
    records_df = csv_files.parse_product_records(blocks_df, archives.INNER_ZIP)
    assert records_df.filter(
        F.col("row_no") == F.col("id_producto")
    ).distinct().count() == len(lines)


def test_corruption_in_any_split_marks_archive_unreadable(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "_CHECKED_PER_TASK", 1)
    (tmp_path / "feed.zip").write_bytes(
        make_zip_with_bad_checksum({"comercio-lista-9.zip": make_chain_zip()})
    )
    inspected_df = archives.inspect_archives(
        archives.find_archives(spark, [str(tmp_path)])
    )
    assert to_sorted_rows(inspected_df.select("readable", "members")) == [(False, None)]


def test_large_skipped_members_are_not_loaded_into_memory(spark, tmp_path):
    content = io.BytesIO()
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        archive.writestr("comercio-lista-9.zip", make_chain_zip(["9|1|7|5|a|"]))
        with archive.open(
            "comercio-lista-2.zip", "w", force_zip64=True
        ) as skipped_member:
            for _ in range(2100):
                skipped_member.write(bytes(1 << 20))
    write_table(
        tmp_path / "feed_archives.parquet",
        "feed_archives",
        [(1, 1, "lunes", june_datetime(2), content.getvalue())],
    )
    manifest_df = deliveries.archive_manifest(spark, str(tmp_path))
    assert to_sorted_rows(
        manifest_df.filter("role = 'skipped'").select("size_bytes")
    ) == [(2100 << 20,)]
    assert to_sorted_rows(streams.snapshot_refresh_stream(spark, str(tmp_path))) == [
        (1, 1, 9, 1, "7", 5, "a", None)
    ]


def test_storage_error_is_not_treated_as_corrupt_archive():
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            raise OSError("connection reset")

    stream = io.BufferedReader(files._StoredFile(FailingStream(make_chain_zip())))
    with pytest.raises(files.StorageError):
        next(archives._list_archive(stream, {}))


def test_scan_tolerates_randomly_corrupted_archives(spark):
    def corrupt(content):
        offset = rng.randrange(len(content))
        return (
            content[:offset] + rng.randbytes(rng.randrange(3)) + content[offset + 1 :]
        )

    rng = random.Random(11)
    inner_zip = make_chain_zip(["9|1|7|5|a|"])
    contents = [corrupt(make_zip({"comercio-a-9.zip": inner_zip})) for _ in range(1000)]
    contents += [
        make_zip({"comercio-a-9.zip": corrupt(inner_zip)}) for _ in range(1000)
    ]
    source_df = spark.createDataFrame(
        enumerate(contents), "archive_id bigint, content binary"
    )
    blocks_df = archives.unpack(
        source_df, archives.inspect_archives(source_df), ["productos.csv"]
    )
    records_df = csv_files.parse_product_records(blocks_df, archives.INNER_ZIP)
    assert to_sorted_rows(records_df.drop(*archives.INNER_ZIP).distinct()) == [
        (1, "9", "1", "7", "5", "a", None)
    ]
