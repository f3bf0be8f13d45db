"""Packing: exact token ids, gapless sequences and little waste."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from isotherm.llm import packing
from isotherm.llm.squares import SquaresPacker

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_places(rows, capacity):
    bins = defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at and length > 0
            at += length
        assert at <= capacity
    return len(bins)


def test_pieces_hold_the_tokenizers_ids(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    # Made-up odd texts: marker and control strings, odd blanks, accents.
    odd = [(-1, None), (-2, ""), (-3, "a\x01b <|endoftext|> x<|startoftext|>y"), (-4, " Á  ÉΣ IT'S 12 ...\u0085"),
           (-5, "word " * 5000), (-5, "word " * 5000)]
    both = documents.unionByName(spark.createDataFrame(odd, "doc_id long, text string"))
    rows = packing.pack_documents(both, TOKENIZER, capacity=512).collect()
    check_places(rows, 512)
    got = defaultdict(lambda: defaultdict(list))
    for r in rows:
        assert r.length * 4 == len(r.tokens) and r.start == r.piece * 512
        got[r.doc_id][r.piece].append(r.tokens)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for r in both.distinct().collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        pieces = got[r.doc_id]
        assert b"".join(pieces[k][0] for k in sorted(pieces)) == np.array(ids, "<u4").tobytes()
        assert {len(p) for p in pieces.values()} == {2 if r.doc_id == -5 else 1}


def test_runs_encode_as_whole_texts_do():
    # Made-up texts that mix letters, signs, blanks and pieces of control strings.
    letters = random.Random(1)
    texts = ["".join(letters.choices("aBß'.s<|> \n\té\u03011Σ \x01ÿ!", k=30)) for _ in range(2000)]
    texts += ["<|ENDOFTEXT|> a", "a<|endoftext|>B", "don't stop's 'll x", "日本語。 漢字 12ab3", "ß÷×ÿ", "x" * 3000]
    encoder = packing.WordEncoder(TOKENIZER)
    for text, raw in zip(texts, encoder.encode(texts, 0), strict=True):
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert np.frombuffer(raw, encoder.kind).tolist() == ids, text


def test_few_sequences():
    sizes = np.sort(np.random.default_rng(3).exponential(600, 5000).clip(1, 2048).astype(int))[::-1]
    packer = SquaresPacker(2048)
    used = defaultdict(int)
    for size in sizes.tolist():
        number, offset = packer.place(size)
        assert offset == used[number]
        used[number] += size
    assert max(used.values()) <= 2048 and len(used) == packer.bins
    assert packer.bins <= 1.01 * sizes.sum() / 2048


def test_no_documents(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).collect() == []


def test_every_place_has_the_smallest_sum_of_squares():
    import random
    pick, capacity = random.Random(1), 40
    packer, gaps = SquaresPacker(capacity), {}
    for _ in range(3000):
        size = pick.choice([pick.randrange(1, 41), pick.randrange(1, 12)])

        def squares(number, gap):
            after = [g for n, g in {**gaps, number: gap - size}.items() if g]
            return sum(after.count(g) ** 2 for g in set(after))

        choices = {gap: squares(n, gap) for n, gap in gaps.items() if gap >= size}
        least = min([*choices.values(), squares(-1, capacity)])
        number, offset = packer.place(size)
        assert squares(number, gaps.get(number, capacity)) == least and offset == capacity - gaps.get(number, capacity)
        gaps[number] = gaps.get(number, capacity) - size
        gaps = {n: g for n, g in gaps.items() if g}
