import gzip
import hashlib
import io

from linkrank.llm.warc import normalise, read_archives, read_records, with_first_copies, write_archives

# Invented pages: repeated payloads, header-like texts, a null and an empty page, a null id.
LONG = "<p>é " * 60
PAGES = [
    (5, "http://a.test/x y\r\nEvil: 1", LONG), (2, None, LONG), (9, "http://b.test", LONG), (3, "u", None), (4, "u", ""),
    (6, "u", "short"), (7, "u", "short"), (8, "u", "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n" * 9), (10, "u", "x" * 3_000_000),
]


def test_archives_read_back(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "spare") for p in PAGES], "page_id long, url string, html string, digest string").repartition(3)
    write_archives(with_first_copies(pages), f"file://{tmp_path}/streams")
    index = normalise(spark, f"file://{tmp_path}/streams", f"file://{tmp_path}/out")
    found = {r.page_id: tuple(r)[1:] for r in read_archives(index).collect()}
    wanted = {}
    for page, _, html in PAGES:
        payload = (html or "").encode()
        repeats = html == LONG and page != 2
        wanted[page] = (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if repeats else "response", 2 if repeats else None)
    assert found == wanted and index.count() == len(PAGES)
    for file in (tmp_path / "out/archives").glob("*.warc.gz"):
        rows = index.where(index.file.endswith(file.name)).collect()
        data = file.read_bytes()
        assert sum(r.length for r in rows) == len(data)
        for r in rows:
            assert len(list(read_records(io.BytesIO(gzip.decompress(data[r.offset : r.offset + r.length]))))) == 1


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(with_first_copies(pages), f"file://{tmp_path}/streams")
    assert read_archives(normalise(spark, f"file://{tmp_path}/streams", f"file://{tmp_path}/out")).count() == 0


def test_archives_with_like_names_stay_apart(spark, tmp_path):
    for number, name in enumerate(("a/site.part1", "a/site.part2", "b/site.part1")):
        page = spark.createDataFrame([(number, "u", f"page {number}")], "page_id long, url string, html string")
        write_archives(with_first_copies(page), f"file://{tmp_path}/made{number}")
        (file,) = (f for f in (tmp_path / f"made{number}").glob("*.gz") if f.stat().st_size > 50)
        place = tmp_path / "in" / f"folder={name[0]}" / f"{name[2:]}.warc.gz"
        place.parent.mkdir(parents=True, exist_ok=True)
        place.write_bytes(file.read_bytes())
    found = read_archives(normalise(spark, f"file://{tmp_path}/in", f"file://{tmp_path}/out"))
    assert sorted(r.page_id for r in found.collect()) == [0, 1, 2]


def test_records_have_all_mandatory_fields(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, LONG), (2, None, LONG), (None, None, "x")], "page_id long, url string, html string")
    write_archives(with_first_copies(pages), f"file://{tmp_path}/streams")
    fields = [f for file in (tmp_path / "streams").glob("*.gz") for f, _, _ in read_records(io.BufferedReader(gzip.open(file)))]
    assert len({f["warc-record-id"] for f in fields}) == 3
    assert all(f["warc-date"].endswith("Z") and f["warc-type"] and f["content-length"] for f in fields)
    assert [f["warc-profile"].endswith("identical-payload-digest") for f in fields if f["warc-type"] == "revisit"] == [True]


def test_archives_of_other_tools_are_read(spark, tmp_path):
    # A made-up record with none of the optional fields.
    (tmp_path / "in").mkdir()
    block = b"HTTP/1.1 200 OK\r\n\r\nhello"
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1-2>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    (tmp_path / "in" / "x.warc.gz").write_bytes(gzip.compress(record * 2))
    rows = read_archives(normalise(spark, f"file://{tmp_path}/in", f"file://{tmp_path}/out")).collect()
    assert [tuple(r) for r in rows] == [(None, 5, hashlib.sha256(b"hello").hexdigest(), "response", None)] * 2
