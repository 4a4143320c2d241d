import logging

from commentflow.plans.jobs import load_corpus_folders


def test_loads_every_text_file_of_the_class_folders(spark, tmp_path, caplog):
    # File names and texts are made up for the test.
    files = {
        "neg/1.txt": "m\u00f3n ngon\r\nl\u1eafm_nha\r".encode(), "neg/.hidden.txt": b" dot ", "neg/_under.txt": b"underscore", "neg/.txt": b"no name",
        "pos/1.txt": b"two\nlines", "pos/empty.txt": b"", "pos/bad.txt": b"ok \xe1\x80", "pos/2.TXT": b"case", "pos/3.txt.bak": b"backup",
        "neg/archive/4.txt": b"deeper", "neg/folder.txt/5.txt": b"deeper", "extra/6.txt": b"other", "neg/t\u00ean d\u00e0i%20 #1.txt": b"odd name",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    for root in (f"{tmp_path}/in", f"file:{tmp_path}/in/"):
        out = f"{tmp_path}/out-{len(root)}"
        with caplog.at_level(logging.WARNING):
            rows = load_corpus_folders(spark, root, ["neg", "pos", "neutral"], out).collect()
        assert {tuple(r) for r in rows} == {
            ("neg", "1.txt", "m\u00f3n ngon\nl\u1eafm_nha"), ("neg", ".hidden.txt", "dot"), ("neg", "_under.txt", "underscore"), ("neg", ".txt", "no name"),
            ("pos", "1.txt", "two\nlines"), ("pos", "empty.txt", ""), ("neg", "t\u00ean d\u00e0i%20 #1.txt", "odd name"),
        }
        assert len(rows) == 7
        assert [r["path"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == [f"{root.rstrip('/')}/pos/bad.txt"]
    assert "neutral" in caplog.text
    assert load_corpus_folders(spark, f"{tmp_path}/in", ["none"], f"{tmp_path}/out").count() == 0
