"""Photo catalogue on a few made-up files: image headers with nothing behind them."""

import datetime as dt
import struct

from shelfwise.plans import images

MODIFIED = dt.datetime(2026, 1, 1)


def jpeg(width, height, preview=b""):
    size = struct.pack(">HBHHB", 17, 8, height, width, 3) + bytes(9)
    info = b"\xff\xe1" + struct.pack(">H", len(preview) + 2) + preview
    return b"\xff\xd8" + info + b"\xff\xc0" + size + b"\xff\xd9"


def png(width, height):
    return images.PNG_SIGNATURE + struct.pack(">I", 13) + b"IHDR" + struct.pack(">II", width, height) + bytes(5)


def test_sizes_come_from_the_main_header():
    assert images.header_size(jpeg(640, 480, preview=jpeg(16, 12))) == (640, 480)
    assert images.header_size(png(30, 20)) == (30, 20)
    for broken in (None, b"", b"text", jpeg(640, 480)[:9], b"\xff\xd8"):
        assert images.header_size(broken) == (None, None)


def put(spark, folder, files):
    rows = [(k, f"/landing/photos/{path}", MODIFIED, len(data), bytearray(data)) for k, (path, data) in enumerate(files)]
    (spark.createDataFrame(rows, "image_id long, path string, modified timestamp, length long, content binary")
     .write.mode("overwrite").parquet(str(folder / "images.parquet")))


def test_catalogue_adds_new_photos_of_its_own_source(spark, tmp_path):
    one, other = tmp_path / "one", tmp_path / "other"
    first = [("poppy/1.jpg", jpeg(640, 480)), ("poppy/2.JPG", jpeg(300, 500)), ("rose/3.jpg", b""), ("notes.txt", b"text")]
    put(spark, one, first)
    put(spark, other, [("tulip/9.png", png(500, 500))])
    assert images.image_catalogue_job(spark, str(one)).count() == 3
    assert [r.label for r in images.image_catalogue_job(spark, str(other)).collect()] == ["tulip"]
    put(spark, one, [*first, ("rose/4.jpg", jpeg(400, 400))])
    for _ in range(2):
        found = {r.path.rsplit("/", 1)[1]: r for r in images.image_catalogue_job(spark, str(one)).collect()}
        assert sorted(found) == ["1.jpg", "2.JPG", "3.jpg", "4.jpg"]
        assert tuple(found["1.jpg"].size) == (640, 480) and found["3.jpg"].size.width is None
        assert bytes(found["4.jpg"].content) == jpeg(400, 400)
    counts = {tuple(r) for r in images.image_label_counts_job(spark, str(one)).collect()}
    assert counts == {("poppy", 2, 1), ("rose", 2, 1)}
