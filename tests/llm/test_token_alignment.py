import os
import random
from collections import Counter

import pyarrow.parquet as pq
import sentencepiece
from tokenizers import Tokenizer

from commentflow.llm.token_alignment import WordAligner, align_tokens, alignment_report, split_words

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def byte_tokens(tokenizer):
    """The bytes of every token: printable Latin-1 characters stand for themselves, others follow from U+0100 on."""
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xAD)]
    table = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    return {i: bytes(table[c] for c in t) for t, i in tokenizer.get_vocab().items() if not t.startswith("<|")}


class Plain:
    """Encodes whole texts and walks along both lists of tokens."""

    def __init__(self):
        self.a = Tokenizer.from_file(FILES[0])
        self.a.encode_special_tokens = True
        self.a_bytes = byte_tokens(self.a)
        self.b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])

    def b_bytes(self, i):
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode()

    def align(self, text):
        none = 0, 0, 0, "", {}, False
        whole = (" " + (text or "")).encode()
        a = self.a.encode(" " + (text or ""), add_special_tokens=False).ids
        b = self.b.encode(text or "", num_threads=1)
        if not text or b"".join(map(self.a_bytes.get, a)) != whole or b"".join(map(self.b_bytes, b)) != whole:
            return none
        groups, mine, other, ahead, rest = [], [], [], 0, iter(b)
        for x in a:
            mine.append(x)
            ahead += len(self.a_bytes[x])
            while ahead > 0:
                other.append(next(rest))
                ahead -= len(self.b_bytes(other[-1]))
            if ahead == 0:
                groups.append((mine, other))
                mine, other = [], []
        links = Counter(x << 32 | y for g in groups for x in g[0] for y in g[1])
        written = ";".join(",".join(map(str, g[0])) + "|" + ",".join(map(str, g[1])) for g in groups)
        return len(a), len(b), len(groups), written, dict(links), True


def odd_texts(n):
    rng = random.Random(6)
    parts = ["the", "river", " ", "  ", " ", "\n", "\t", "\u3000", "\u2581", "\u00a0", "\u0301", "caf\u00e9", "\u2603", "\U0001f600", "'s", "12", "...", "<|endoftext|>", "<s>", "<0x0A>", "\x1c", "\ufb01", "\ufeff", "\u200b", "\x00", "\u6cb3\u5ddd"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_words_align_as_their_text():
    plain, aligner = Plain(), WordAligner(*FILES)
    texts = odd_texts(4000)
    for text, found in zip(texts, aligner.align([split_words(t) for t in texts]).to_pylist()):
        got = *[found[k] for k in ("n_a", "n_b", "n_groups", "groups")], dict(zip(found["pairs"], found["times"])), found["lossless"]
        assert got == plain.align(text), repr(text)


def test_long_texts_in_parts(spark, make_docs):
    plain = Plain()
    texts = [None, "", "a", "no_spaces_" * 9, "the river and the mill " * 40, " lead", "trail ", "x  y " * 9, *odd_texts(60)]
    rows = [*enumerate(texts), (4, texts[4]), (4, "another text of the same id"), (None, texts[4])]
    in_order = lambda i, *counts, links, lossless: (str(i), *map(str, counts), str(sorted(links.items())), lossless)
    want = sorted(in_order(i, *x[:4], links=x[4], lossless=x[5]) for i, x in ((i, plain.align(t)) for i, t in rows))
    for size in (3, 20, 10_000):
        found = align_tokens(make_docs(rows), *FILES, chunk_chars=size).collect()
        got = (in_order(*r[:5], links=dict(zip(r["pairs"], r["times"])), lossless=r["lossless"]) for r in found)
        assert sorted(got) == want


def test_counts_over_all_documents(spark, small):
    plain = Plain()
    docs = pq.read_table(os.path.join(small, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    found = {d["doc_id"]: plain.align(d["text"]) for d in docs}
    counts = Counter(p for x in found.values() for p in x[4])
    most = {}
    for p, n in counts.items():
        most[p >> 32] = max(n, most.get(p >> 32, 0))
    rows = alignment_report(spark, small).collect()
    assert len(rows) == len(docs)
    for r in rows:
        n_a, n_b, n_groups, _, links, _ = found[r["doc_id"]]
        best = sum(t for p, t in links.items() if counts[p] == most[p >> 32])
        assert tuple(r)[1:7] == (n_a, n_b, n_groups, sum(links.values()), best, sum(t * counts[p] for p, t in links.items()))


def test_no_rows(spark, make_docs):
    assert align_tokens(make_docs(["a"]).where("false"), *FILES).count() == 0
