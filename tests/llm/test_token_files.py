import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from commentflow.llm.token_files import WordEncoder, read_token_index, write_token_files
from commentflow.session import work_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_as_their_text():
    rng = random.Random(3)
    parts = ["the", "It's", "'s", " ", "  ", "\n", "　", "\u0085", "é", "e", "́", "<|endoftext|>", "<|end", "ÀB", "12", "...", "😀", "\x1c", "​", "﻿", "İ", "ß", "H", "\u0331", "E", ".", ",#", "'S", "\t"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    encoder, tokenizer = WordEncoder(FILE), Tokenizer.from_file(FILE)
    ids, ends = encoder.encode(pa.array([None, *texts]).slice(1))
    for text, ids in zip(texts, np.split(ids, ends[:-1])):
        assert list(ids) == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_trip_over_files(spark, make_docs):
    tokenizer = Tokenizer.from_file(FILE)
    texts = [(i * 7 % 50, f"Word {i} and some more, " * (i % 9)) for i in range(50)]
    texts += [(100, None), (101, ""), (102, "river mill " * 20000), (-5, "first")]
    folder = work_dir(spark, "tokens")
    write_token_files(make_docs(texts), FILE, folder)
    rows = read_token_index(spark, folder).orderBy("start").collect()
    start = 0
    assert [r["doc_id"] for r in rows] == sorted(i for i, _ in texts)
    for r in rows:
        ids = [*tokenizer.encode(dict(texts)[r["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_repeated_and_missing_ids_and_no_rows(spark, make_docs):
    folder = work_dir(spark, "tokens")
    write_token_files(make_docs([(None, "a"), (3, "a"), (3, "a")]), FILE, folder)
    assert [tuple(r)[:3] for r in read_token_index(spark, folder).orderBy("start").collect()] == [(None, 0, 2), (3, 2, 2), (3, 4, 2)]
    folder = work_dir(spark, "tokens")
    write_token_files(make_docs(["a"]).where("false"), FILE, folder)
    assert read_token_index(spark, folder).count() == 0
