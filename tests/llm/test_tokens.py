"""Token counts and the alignment of two tokenizers, against their own libraries. All texts are made up."""

import collections
import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.test_documents import ODD, documents, made_up
from tunelake.llm import alignment, bpe, token_counts
from tunelake.llm import words as w

HARD = [*ODD, "aaa aaaa aaaaa", "a" * 1001, "acgt" * 900 + "tga" * 50, "x▁y", "x ▁", "<|endoftext|> <s> </s>", " lead", "end ",
        "  two  spaces  ", "\n", "a\n \nb", "\x00 \x01", "\x85 a \x85 b", "🎉 🎉🎉", "ΟΔΟΣ Σ", "lo" * 300 + "ol" * 77]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_merged_in_step_have_the_library_ids(name):
    library, own = Tokenizer.from_file(vocabulary(name)), bpe.Codec(vocabulary(name), token_counts.RankSynchronousMerges)
    texts = [x or "" for x in HARD] + made_up(10)
    found = [np.frombuffer(x, "<u4").tolist() for block in w.blocks(pa.array(texts), 5000) for x in own.encode(block)]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_counts(spark):
    path = vocabulary("word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), [*HARD, *made_up(5), "one two"]
    rows = documents(spark, texts)
    found = token_counts.count_tokens(rows.unionByName(rows.where("doc_id = 4")), path, max_tokens=100)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    expected = []
    for i, text in [*enumerate(texts), (4, texts[4])]:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        expected.append((i, len((text or "").encode()), n, n > 100))
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert token_counts.count_tokens(rows.limit(0), path).count() == 0


def _aligned(texts: list[str | None]) -> list[tuple]:
    """Every text's measures, found by walking along both token sequences."""
    a, b = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    a.encode_special_tokens = True
    back = {c: i for i, c in enumerate(bpe.byte_characters())}
    found, links = [], []
    for text in texts:
        whole = (" " + (text or "")).encode()
        ids = [a.encode(whole.decode(), add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        data = [[bytes(back[c] for c in a.id_to_token(i)) for i in ids[0]],
                [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]]]
        if any(b"".join(x) != whole for x in data):
            found.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        owner = [[i for i, x in enumerate(part) for _ in x] for part in data]  # of each byte
        pairs = sorted(set(zip(*owner, strict=True)))
        links.append([(ids[0][i], ids[1][j]) for i, j in pairs])
        groups, i, j = [], 0, 0
        for at in range(1, len(whole) + 1):
            if at == len(whole) or all(x[at] != x[at - 1] for x in owner):
                k, m = owner[0][at - 1] + 1, owner[1][at - 1] + 1
                groups.append(",".join(map(str, ids[0][i:k])) + "|" + ",".join(map(str, ids[1][j:m])))
                i, j = k, m
        found.append((len(ids[0]), len(ids[1]), len(groups), len(pairs), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    count = collections.Counter(x for own in links for x in own)
    best = collections.Counter()
    for (_, piece), n in count.items():
        best[piece] = max(best[piece], n)
    return [(*x, sum(count[p] == best[p[1]] for p in own), sum(count[p] for p in own)) for x, own in zip(found, links, strict=True)]


def test_alignment_of_two_tokenizers(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_DOCUMENTS", 20)
    texts = [*HARD, *made_up(12), *made_up(12)]
    files = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    found = alignment.align(documents(spark, texts).repartition(3), *files)
    assert found.columns == ["doc_id", *alignment.MEASURES, "n_best", "count_sum"]
    assert [tuple(r)[1:] for r in sorted(found.collect())] == _aligned(texts)
    assert alignment.align(documents(spark, texts).limit(0), *files).count() == 0


def test_bitmaps_count_documents_and_links():
    times = np.random.default_rng(3).integers(0, 9, size=(40, 900)) * (np.random.default_rng(4).random((40, 900)) < 0.2)
    pair, document = np.nonzero(times)
    planes = alignment.planes_of(pair, document, times[pair, document], 40)
    assert alignment.union(planes).counts().tolist() == (times > 0).sum(1).tolist()
    assert sum(x.counts() << k for k, x in enumerate(planes)).tolist() == times.sum(1).tolist()
    again = np.zeros_like(times)
    for k, plane in enumerate(planes):
        again[plane.documents()] += 1 << k
    assert (again == times).all()
