"""Token alignment against a plain version that looks at every pair of tokens."""

from __future__ import annotations

import os
from base64 import b64decode
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from creditpit.llm import token_alignment
from creditpit.llm.storage import Scratch

from .data import documents, odd_texts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs tokenizer files")
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def spans(texts):
    """For each text: (id, start, end) of each token of both tokenizers, or nothing if bytes differ.

    The bytes of the first one's tokens come from the same vocabulary in another format.
    """
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    with open(f"{FOLDER}/byte_bpe_50k.tiktoken", "rb") as lines:
        raw = {int(i): b64decode(token) for token, i in map(bytes.split, lines)}
    for text in texts:
        a = [(i, raw[i]) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            yield [], []
            continue
        out = []
        for tokens in (a, b):
            end, found = 0, []
            for i, token in tokens:
                found.append((i, end, end + len(token)))
                end += len(token)
            out.append(found)
        yield tuple(out)


def brute_force(texts):
    """Groups and links of each text from its tokens' spans, then the corpus-wide counts."""
    parts = []
    for a, b in spans(texts):
        shared = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups, start = [], 0
        for end in shared:
            groups.append("|".join(",".join(str(i) for i, x, y in side if start <= x and y <= end) for side in (a, b)))
            start = end
        parts.append((len(a), len(b), groups, [(i, j) for i, p, q in a for j, x, y in b if p < y and x < q]))
    count = Counter(link for *_, links in parts for link in links)
    best = defaultdict(int)
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    return [(n_a, n_b, len(groups), len(links), ";".join(groups), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links))
            for n_a, n_b, groups, links in parts]


@pytest.mark.parametrize("most", [0, token_alignment.BROADCAST_PAIRS])
def test_against_brute_force(spark, monkeypatch, most):
    """Also with counts too many to broadcast, and groups of few texts."""
    monkeypatch.setattr(token_alignment, "GROUP_BYTES", 3000)
    texts = [t for t in odd_texts(3, 60) if len(t or "") < 5000] + [
        "<|endoftext|> and <s> are text", "  two  spaces ", "日本語のテキスト 🤖🤖 x", "tab\tand\r\nline", "ﬁx it", "a" * 300, "x\x00y", "copy", "copy"]
    scratch = Scratch(spark, "test")
    aligned = scratch.store(token_alignment.align_tokens(documents(spark, texts), *FILES).withColumn("row", F.monotonically_increasing_id()))
    keep = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"]
    found = token_alignment.with_link_counts(aligned, token_alignment.pair_counts(aligned), keep, most).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == brute_force(texts)


def test_no_documents(spark):
    aligned = token_alignment.align_tokens(documents(spark, []), *FILES)
    assert aligned.collect() == [] and token_alignment.pair_counts(aligned).collect() == []
