import gzip

from tests.helpers import bag, dump_name, write_dump, write_gzip
from viewtally.jobs.ingest import ingest
from viewtally.sources.blacklist import read_blacklist
from viewtally.sources.dumps import read_dump_lines, read_pageviews

ACCEPTED_LINES = {
    "en Alpha 10 0": ("en", "Alpha", 10, 0),
    'en "Quoted" 3 0': ("en", '"Quoted"', 3, 0),
    'en "Open 2 0': ("en", '"Open', 2, 0),
    "en A\\B 4 0": ("en", "A\\B", 4, 0),
    "en \\N 5 0": ("en", "\\N", 5, 0),
    "en  6 0": ("en", "", 6, 0),
    "  +007 -0": ("", "", 7, 0),
    "de Köln,\tDom%20 -7 9": ("de", "Köln,\tDom%20", -7, 9),
    f"{'🦉' * 20} X 2147483647 -2147483648": ("🦉" * 20, "X", 2**31 - 1, -(2**31)),
}
# These lines are intentionally malformed.
REJECTED_LINES = {
    **dict.fromkeys(["", "foo", "en short 1", "en a b 1 0"], "field_count"),
    **dict.fromkeys(["en X 1 0 ", "en\tX\t1\t0"], "field_count"),
    f"{'🦉' * 21} X many 0": "domain_too_long",
    **{
        f"en X {count} 0": "bad_integer"
        for count in ("1.5", "2147483648", "", "٣", "1\t", "+")
    },
    f"{'🦉' * 20} X 1 many": "bad_integer",
}


def test_every_line_is_parsed_or_rejected_with_reason(spark, landing):
    write_dump(
        landing, 20210501, 9, [*ACCEPTED_LINES, *REJECTED_LINES, *ACCEPTED_LINES]
    )
    metadata = (dump_name(20210501, 9), 20210501, 9)
    accepted = [(*metadata, *fields, None, None) for fields in ACCEPTED_LINES.values()]
    rejected = [
        (*metadata, None, None, None, None, reason, line)
        for line, reason in REJECTED_LINES.items()
    ]
    assert bag(read_pageviews(spark, landing)) == bag(accepted * 2 + rejected)


def test_rejects_lines_with_invalid_utf8(spark, tmp_path):
    folder = tmp_path / "batch [1] {a,b}"
    # The first line is intentionally encoded as Latin-1.
    write_dump(folder, 20210501, 9, []).write_bytes(
        gzip.compress(b"de K\xf6ln 1 0\nen A 1 0\r\n")
    )
    assert bag(read_pageviews(spark, folder), "reject_reason") == bag(
        [("bad_encoding",), (None,)]
    )


def test_non_dump_files_are_never_opened(spark, landing):
    for name in (
        "pageviews-20210501-090000.gz.tmp",
        "copy-of-pageviews-20210501-090000.gz",
        "pageviews-20210501-240000.gz",
        "pageviews-20210230-090000.gz",
        "pageviews-20210501-093000.gz",
    ):
        (landing / name).write_text("not an archive")
    assert read_pageviews(spark, landing).isEmpty()
    write_dump(landing, 20200229, 0, ["en A 1 0"])
    write_dump(landing / "edition=1", 20200229, 0, ["en A 1 0"] * 5)
    assert bag(read_pageviews(spark, landing), "date", "hour") == {(20200229, 0): 1}


def test_ingest_detects_corrupt_archives_and_loads_valid_ones(store, landing):
    archive = gzip.compress(b"".join(b"en Page_%d 1 0\n" % i for i in range(5000)))
    # Intentionally corrupt archives: empty, truncated (header, body or trailer) and modified.
    corrupt_archives = [b"", archive[:5], archive[: len(archive) // 2], archive[:-1]]
    corrupt_archives += [archive[:-8] + bytes(8), b"<html>", archive + b"trailing text"]
    valid_archives = [
        archive,
        gzip.compress(b""),
        archive + archive,
        archive + bytes(512),
    ]
    for hour, content in enumerate(corrupt_archives + valid_archives):
        (landing / dump_name(20210501, hour)).write_bytes(content)
    actual = ingest(store, landing).orderBy("hour").collect()
    expected = [("damaged", 0)] * len(corrupt_archives) + [
        ("loaded", n) for n in (5000, 0, 10000, 5000)
    ]
    assert [(row.status, row.total_lines) for row in actual] == expected
    assert store.rows().count() == 20_000


def test_preserves_leading_bom_in_dump(spark, store, landing):
    write_dump(landing, 20210501, 9, ["\ufeffen A 1 0"] * 2)
    ingest(store, landing)
    for df in (read_pageviews(spark, landing), store.rows()):
        assert bag(df, "domain") == {("\ufeffen",): 2}


def test_crlf_across_chunk_boundary_is_one_line_ending(spark, landing):
    text = b"x" * (2**20 - 1) + b"\r\nsecond\rthird\n\nunended"
    write_dump(landing, 20210501, 9, []).write_bytes(gzip.compress(text))
    lengths = [len(row.line) for row in read_dump_lines(spark, landing).collect()]
    assert lengths == [2**20 - 1, 6, 5, 0, 7]


def test_read_blacklist_preserves_bom_and_does_not_expand_globs(spark, tmp_path):
    folder = tmp_path / "100% list[1]"
    write_gzip(folder / "zipped.gz", ["\ufeffen A", "\ufeffen A"])
    (folder / "bl[1].txt").write_text("\ufeffen B\n")
    (folder / "plain.txt").write_text("en C\n")
    assert bag(read_blacklist(spark, folder / "bl[1].txt")) == {("\ufeffen", "B"): 1}
    assert bag(read_blacklist(spark, folder), "domain") == {
        ("\ufeffen",): 3,
        ("en",): 1,
    }


def test_blacklist_entries_are_literal(spark, tmp_path):
    lines = [
        "en Home",
        "en Home",
        "en \\N",
        'en "Open',
        " ",
        "en A\tB",
        "",
        "en\tTab",
        "en a b",
    ]
    blacklist_df = read_blacklist(
        spark, write_gzip(tmp_path / "blacklist.tsv.gz", lines)
    )
    assert bag(blacklist_df) == bag(line.split(" ") for line in lines[:6])
