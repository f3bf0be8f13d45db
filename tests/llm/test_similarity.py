"""Similar groups against a comparison of all pairs."""

import random
import re

import pytest

from isotherm.llm import similarity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(docs, shingle, percent):
    sets = {}
    for i, text in docs:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + shingle]) for k in range(max(len(w) - shingle + 1, 1))} if w else set()
    up = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and up[a] != up[b]:
                low, high = sorted((up[a], up[b]))
                up = {k: low if v == high else v for k, v in up.items()}
    return {i: (len(sets[i]), up[i]) for i in sets}


def made_up_documents(seed):
    """Families of edited copies that drift apart, short texts and odd rows."""
    pick = random.Random(seed)
    word = lambda: pick.choice("ab Cd éf gh ij".split()) + str(pick.randrange(300))
    docs, i = [], 0
    for _ in range(14):
        text = [word() for _ in range(pick.choice([2, 4, 12, 60, 200, 500]))]
        for _ in range(pick.randrange(1, 9)):
            docs.append((i := i + 3, pick.choice([" ", "\n"]).join(text)))
            text = list(text)
            for _ in range(max(1, len(text) // pick.choice([30, 60, 90]))):
                text[pick.randrange(len(text))] = word()
    pick.shuffle(docs)
    return docs + [(1, None), (2, ""), (4, " \n"), (5, "One two"), (7, "one TWO"), (8, "one"), (10000, docs[0][1])]


@pytest.mark.parametrize("shingle, percent, chunk_bytes", [(3, 90, 1 << 20), (5, 80, 20_000)])
def test_matches_all_pairs(spark, shingle, percent, chunk_bytes):
    docs = made_up_documents(shingle)
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, node string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(df, shingle, percent, chunk_bytes).collect()}
    assert got == plain(docs, shingle, percent)


def test_large_buckets_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BUCKET_SETS", 3)
    monkeypatch.setattr(similarity, "BLOCK_SETS", 3)
    monkeypatch.setattr(similarity, "HUBS", 1)
    docs = made_up_documents(9)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(df, 3, 80).collect()}
    assert got == plain(docs, 3, 80)


def test_large_buckets_do_not_join_unlike_texts(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BUCKET_SETS", 4)
    pick = random.Random(4)
    # Unrelated texts of like length, all with one line in common.
    texts = [" ".join(["all of these begin with the same line", *(str(pick.randrange(10 ** 9)) for _ in range(pick.randrange(50, 60)))]) for _ in range(400)]
    texts += [texts[0] + " end", texts[7] + " end"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    joined = []
    monkeypatch.setattr(similarity, "_links", lambda texts, named, candidates, *rest: joined.append(candidates) or candidates)
    got = {r.doc_id: r.component_id for r in similarity.similar_groups(df, 5, 80).collect()}
    assert joined[0].where("a != b").distinct().count() == 2
    assert got == {i: i for i in range(400)} | {400: 0, 401: 7}


@pytest.mark.parametrize("shingle, percent, shared", [(3, 90, 0.8), (3, 90, 0.86), (3, 90, 0.97), (5, 80, 0.75)])
def test_texts_from_one_template(spark, monkeypatch, shingle, percent, shared):
    """Most of each text comes from a template, with the rest in several places.
    Texts meet only by their own part, unless they hardly have one."""
    monkeypatch.setattr(similarity, "BUCKET_SETS", 20)
    monkeypatch.setattr(similarity, "BLOCK_SETS", 40)
    pick = random.Random(6)
    template = [f"t{pick.randrange(10 ** 6)}" for _ in range(300)]
    docs = []
    for i in range(240):
        text = list(template)
        for at in (10, 150):
            length = round((1 - shared) * 150)
            text[at:at + length] = [f"w{pick.randrange(10 ** 6)}" for _ in range(length)]
        docs.append((i, " ".join(text)))
    docs += [(1000 + i, docs[i][1] + " more") for i in range(0, 240, 40)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    seen, links = [], similarity._links
    monkeypatch.setattr(similarity, "_links", lambda texts, named, candidates, *rest: seen.append(candidates.checkpoint()) or links(texts, named, seen[0], *rest))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(df, shingle, percent).collect()}
    assert got == plain(docs, shingle, percent)
    if shared < 0.9:
        assert seen[0].where("a != b").distinct().count() <= 12


def test_missing_and_repeated_ids(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(None, text), (None, text + " x"), (3, text + " x y"), (3, "other"), (8, text)]
    got = similarity.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()
    assert sorted((r.n_shingles, r.component_id) for r in got) == [(1, 3), (10, 3), (10, 3), (11, 3), (12, 3)]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert similarity.one_of_each_group(none).collect() == []
