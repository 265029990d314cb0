import csv
import random

from riskmesh.sources.csvfiles import file_formats, read_sniffed_csv


def test_every_encoding_and_delimiter_reads_back(spark, tmp_path):
    rng = random.Random(3)
    # Made-up values that need quotes, carry space or look like other formats.
    values = ["007", " x ", "a,b;c", 'say "hi"', "two\nlines", "two\r\nlines", "", "S\\A", "|", "\t"]
    rows = []
    for no, (encoding, delimiter) in enumerate((e, d) for e in ("utf-8", "latin-1") for d in ",;"):
        own = [[f"{no}-{i}", rng.choice(values), rng.choice(values)] for i in range(3000)]
        # The first accented letter comes on the last line.
        own.append([f"{no}-last", "São José", "Łódź" if encoding == "utf-8" else "é"])
        with open(tmp_path / f"f{no}.csv", "w", encoding=encoding, newline="") as f:
            csv.writer(f, delimiter=delimiter).writerows([[" key", "Name ", "REST"], *own])
        rows += own
    got = read_sniffed_csv(spark, str(tmp_path), ["KEY", "NAME", "rest", "other"])
    assert got.columns == ["KEY", "NAME", "rest", "other"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(*[v or None for v in row], None) for row in rows], key=repr)


def test_files_without_line_breaks_in_values_can_be_split(spark, tmp_path):
    (tmp_path / "plain.csv").write_bytes(b'\xef\xbb\xbf"A";B\n"1,5,5,5";x\n')
    (tmp_path / "broken.csv").write_bytes(b'B,a\n"x\ny",2\n')
    (tmp_path / "latin.csv").write_bytes("Ação;B\n3;4\n".encode("latin-1"))
    found = {f.file.rsplit("/", 1)[1]: (f.encoding, f.delimiter, f.multiline) for f in file_formats(spark, str(tmp_path)).collect()}
    assert found == {"plain.csv": ("UTF-8", ";", False), "broken.csv": ("UTF-8", ",", True), "latin.csv": ("ISO-8859-1", ";", False)}
    assert sorted(map(tuple, read_sniffed_csv(spark, str(tmp_path), ["A", "b", "AÇÃO"]).collect()), key=repr) == [("1,5,5,5", "x", None), ("2", "x\ny", None), (None, "4", "3")]
