import hashlib

import pyarrow as pa
import pytest

from carepanel.sources import listing
from carepanel.sources.listing import list_files, with_digests
from tests.support import assert_rows_equal, write_files


def test_lists_all_but_metadata_and_temp_files_regardless_of_folders_per_task(
    spark, tmp_path
):
    files = {
        "_a.csv": "1",
        ".b/.c.csv": "22",
        "x=1/[y] 100%+é/empty": "",
        "d/e/f/g:h.csv": "333",
        "d/i/j.crc": "4",
    }
    ignored_files = dict.fromkeys(
        ["_SUCCESS", "d/._a.csv.crc", "d/_temporary/0/part-0", "k.csv._COPYING_"], ""
    )
    root = write_files(tmp_path / "[root]", files | ignored_files)
    expected = [
        (f"file:{root}/{name}", name, len(text)) for name, text in files.items()
    ]
    for folders_per_task in (2, 256):
        files_df = list_files(spark, root, folders_per_task=folders_per_task)
        assert_rows_equal(files_df.select("address", "path", "bytes"), expected)


def test_accepts_files_and_globs_and_raises_on_missing_path(spark, tmp_path):
    root = write_files(
        tmp_path,
        {"2021/a.csv": "", "2022/b.csv": "", "other/c.csv": "", "other/d.csv": ""},
    )
    files_df = list_files(spark, f"{root}/20*", f"{root}/other/c.csv")
    assert_rows_equal(files_df.select("path"), [("a.csv",), ("b.csv",), ("c.csv",)])
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{root}/none")


def test_hadoop_only_filesystem_is_read_via_copy(spark, tmp_path, monkeypatch):
    root = write_files(tmp_path, {"x/_a.csv": "12"})
    original_locate = listing.locate

    def fake_locate(address, remember=True):
        if root in address:
            raise pa.ArrowInvalid("Unrecognized filesystem type")
        return original_locate(address, remember)

    monkeypatch.setattr(listing, "locate", fake_locate)
    assert_rows_equal(
        list_files(spark, root).select("path", "bytes"), [("x/_a.csv", 2)]
    )


def test_digest_covers_all_byte_ranges_and_fails_if_file_changed_since_listing(
    spark, tmp_path, monkeypatch
):
    def compute_digest(*chunks):
        return hashlib.sha256(
            "".join(hashlib.sha256(chunk).hexdigest() for chunk in chunks).encode()
        ).hexdigest()

    monkeypatch.setattr(listing, "LARGEST_RANGE", 4)
    files_df = list_files(
        spark, write_files(tmp_path, {"long": "0123456789", "empty": ""})
    )
    expected = [
        ("long", compute_digest(b"0123", b"4567", b"89")),
        ("empty", compute_digest(b"")),
    ]
    assert_rows_equal(with_digests(files_df).select("path", "digest"), expected)
    write_files(tmp_path, {"long": "written over"})
    with pytest.raises(Exception, match="has changed since it was listed"):
        with_digests(files_df).collect()
