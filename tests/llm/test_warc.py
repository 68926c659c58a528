import base64
import gzip
import hashlib
import io
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from patchmine.llm import warc_records
from patchmine.llm.warc import read_archives, restore_pages, write_archives
from tests.helpers import create_df, rows
from tests.llm.corpus import generate_text, with_conflicting_columns

# A payload that mimics a record terminator followed by another record's header.
PAYLOAD_WITH_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def pages(spark, data):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", data)
    )


def read_bytes(spark, tmp_path: Path, data: bytes, **options):
    path = tmp_path / "given.warc.gz"
    path.write_bytes(data)
    return read_archives(
        create_df(spark, "path string", [(path.as_uri(),), (path.as_uri(),), (None,)]),
        **options,
    )


def test_pages_round_trip_through_archives(spark, tmp_path, no_broadcasts):
    data = [
        (n, f"http://a.test/é{n}", "<p>hot</p>" if n % 3 else generate_text(n, 200))
        for n in range(60)
    ]
    data += [
        (60, "http://a.test/", PAYLOAD_WITH_WARC_HEADER),
        (61, "http://a.test/", generate_text(0, 500_000)),
    ]
    archives_df = write_archives(
        pages(spark, data), str(tmp_path / "new folder"), file_bytes=4000
    )
    records_df = read_archives(archives_df)
    assert rows(restore_pages(records_df)) == data
    assert rows(records_df, "page_id", "refers_to")[:60] == [
        (n, 1 if n % 3 and n > 1 else None) for n in range(60)
    ]
    assert archives_df.count() > 3 and sum(
        row["records"] for row in archives_df.collect()
    ) == len(data)

    record = records_df.filter("page_id = 60").first()
    member = Path.from_uri(record["path"]).read_bytes()[record["offset"] :][
        : record["stored_bytes"]
    ]
    assert gzip.decompress(member).endswith(
        PAYLOAD_WITH_WARC_HEADER.encode() + b"\r\n\r\n"
    )


def test_handles_nulls_and_duplicate_rows(spark, tmp_path):
    data = [(2, None, None), (1, "a b\r\nPage-ID: 9", ""), (None, "u", "")]
    data += [(3, "u", "x"), (3, "u", "x"), (None, "u", "y")]
    records_df = read_archives(
        write_archives(pages(spark, data), str(tmp_path / "odd"))
    )
    assert rows(
        records_df, "page_id", "record_type", "refers_to", "payload_bytes", "url"
    ) == [
        (None, "response", None, 1, "u"),
        (None, "revisit", 1, 0, "u"),
        (1, "response", None, 0, "a%20b%0D%0APage-ID:%209"),
        (2, "revisit", 1, 0, "about:blank"),
        (3, "response", None, 1, "u"),
        (3, "response", None, 1, "u"),
    ]


def test_handles_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    records_df = read_archives(
        write_archives(pages(spark, []), str(tmp_path / "empty"))
    )
    assert records_df.count() == restore_pages(records_df).count() == 0
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), str(tmp_path / "empty"))


def test_corrupt_records_do_not_affect_valid_records(spark, tmp_path):
    # Interleave deliberately corrupted records with valid ones.
    valid_member = warc_records.encode_record({"WARC-Type": "resource"}, b"payload", 6)
    raw_record = gzip.decompress(valid_member)
    error_by_member = {
        gzip.compress(
            raw_record.replace(b"payload", b"pAyload")
        ): "the block digest does not match",
        warc_records.encode_record(
            {"WARC-Payload-Digest": "sha1:AAAA"}, b"x", 6
        ): "the payload digest does not match",
        gzip.compress(
            raw_record.replace(b"Length: 7", b"Length: 6")
        ): "Content-Length does not frame the block",
        gzip.compress(b"plain text"): "the member is no WARC record",
        valid_member[:-8] + bytes(8): "the gzip member is corrupt",
        warc_records.encode_record(
            {}, bytes(5000), 6
        ): "the record is larger than 1000 bytes",
        valid_member[:-20]: "the gzip member is cut off",
    }
    records_df = read_bytes(
        spark,
        tmp_path,
        b"".join(valid_member + member for member in error_by_member),
        max_record_bytes=1000,
    )
    expected = [
        row
        for error in error_by_member.values()
        for row in ((None, b"payload"), (error, None))
    ]
    assert [
        row[1:] for row in rows(records_df, "offset", "error", "payload")
    ] == expected
    with pytest.raises(PySparkException, match="the block digest does not match"):
        restore_pages(records_df)


def test_read_archives_matches_stdlib_gzip_and_hashlib(spark, tmp_path):
    data = [
        (1, "http://a.test/", PAYLOAD_WITH_WARC_HEADER),
        (2, "http://a.test/", None),
        (3, "http://a.test/", PAYLOAD_WITH_WARC_HEADER),
    ]
    archives_df = write_archives(pages(spark, data), str(tmp_path / "plain"))
    expected = []

    def sha1(content: bytes) -> str:
        return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()

    for (uri,) in rows(archives_df, "path"):
        with gzip.open(Path.from_uri(uri)) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                fields = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                block, page_id = stream.read(int(fields["Content-Length"])), int(
                    fields["Page-ID"]
                )
                assert stream.read(4) == b"\r\n\r\n" and fields[
                    "WARC-Block-Digest"
                ] == sha1(block)
                assert fields["WARC-Payload-Digest"] == sha1(
                    (data[page_id - 1][2] or "").encode()
                )
                payload = block.partition(b"\r\n\r\n")[2]
                expected.append(
                    (
                        page_id,
                        fields["WARC-Type"],
                        fields["WARC-Payload-Digest"],
                        payload,
                    )
                )
    actual = rows(
        read_archives(archives_df),
        "page_id",
        "record_type",
        "payload_digest",
        "payload",
    )
    assert [(*row[:3], row[3] or b"") for row in actual] == sorted(expected) and len(
        expected
    ) == 3


def test_parses_third_party_digests_and_folded_headers():
    block_digest = f"SHA256:{hashlib.sha256(b'abc').hexdigest()}"
    record = f"WARC/1.0\r\nwarc-block-digest: {block_digest}\r\nNote: one\r\n two\r\nCONTENT-LENGTH:3\r\n\r\nabc\r\n\r\n"
    fields, _, payload = warc_records.parse_record(record.encode())
    assert (fields["note"], payload) == ("one two", b"abc")
    assert fields["warc-payload-digest"] == "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"


@pytest.mark.parametrize("chunk_bytes", [3, 7, 21, 22])
def test_gzip_member_parsing_is_independent_of_chunk_size(monkeypatch, chunk_bytes):
    monkeypatch.setattr(warc_records, "_CHUNK_BYTES", chunk_bytes)
    stream = io.BytesIO(
        gzip.compress(b"a") + gzip.compress(b"b") + b"junk" * 9 + gzip.compress(b"c")
    )
    members = list(warc_records.iter_gzip_members(stream, 100))
    assert [member[:2] for member in members] == [(0, 21), (21, 21), (42, 36), (78, 21)]
    assert [content for _, _, content in members if isinstance(content, bytes)] == [
        b"a",
        b"b",
        b"c",
    ]
