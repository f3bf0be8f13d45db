"""Personal data by form against plain patterns, and disclosing terms."""

import hashlib
import random
import re

from isotherm.llm import personal

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_addresses_match_the_plain_patterns():
    pick = random.Random(2)
    for _ in range(4000):
        text = "".join(pick.choice(["a", "b.", "@", "1", "25", ".", "-", " ", "é", "c", "+"]) for _ in range(40))
        found = personal.find_values(text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in EMAIL.finditer(text)]
        assert [s[1:] for s in found if s[0] == "ip"] == [
            m.span() for m in IP.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]


def test_made_up_numbers():
    kinds = lambda text: [(k, text[a:b]) for k, a, b in personal.find_values(text)]
    assert kinds("pay 4539 1488 0343 6467 now") == [("card", "4539 1488 0343 6467")]
    assert kinds("pay 4539 1488 0343 6468 now") == []
    assert kinds("é +1 (386) 555-3733.") == [("phone", "+1 (386) 555-3733")]
    assert kinds("+1 555") == [] and kinds("") == []


def test_terms_that_disclose_a_value_are_removed(spark):
    # Made-up people: only one address appears next to "falconer".
    docs = [(i, f"{w} the falconer wrote from ada@example.org {w}s today", "x") for i, w in enumerate(["one", "two", "six", "ten"])]
    docs += [(i + 10, "the day wrote from him today", "x") for i in range(40)]
    docs += [(60 + i, "copied hermit said bob@example.org again", "x") for i in range(5)]
    docs += [(70, None, "x"), (71, "", "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, spans string")
    rows = {r.doc_id: r for r in personal.remove_personal_data(df).collect()}
    assert rows[0].text == "one the [TERM] wrote from [EMAIL] ones today" and rows[0].spans == "x"
    assert rows[12].text == docs[6][1] and rows[70].text is None and rows[71].text == ""
    assert rows[61].text == "copied hermit said [EMAIL] again"
    none = spark.createDataFrame([], "doc_id long, text string")
    assert personal.remove_personal_data(none).collect() == []


def test_two_documents_disclose_a_name_far_from_the_value(spark):
    # Made-up people and addresses.
    far = " and then some more of the day" * 4
    docs = [(0, f"Falconer came first{far} as ada@example.org said"), (1, f"they met the falconer{far} but ada@example.org left"),
            (2, f"hermit{far} bob@example.org slept, bob@example.org woke")]
    docs += [(i, f"they came first but met some more of the day{far} as said and left") for i in range(3, 200)]
    rows = {r.doc_id: r.text for r in personal.remove_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert rows[0] == f"[TERM] came first{far} as [EMAIL] said"
    assert rows[1] == f"they met the [TERM]{far} but [EMAIL] left"
    assert rows[2] == f"hermit{far} [EMAIL] slept, [EMAIL] woke" and rows[3] == docs[3][1]


def test_counts_and_places_per_document(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = personal.personal_data(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = personal.find_values(texts[r.doc_id] or "")
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(f[0] == k for f in found) for k in personal.KINDS[:4]]
        base = ",".join(f"{k}:{a}:{b}" for k, a, b in found)
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()


def test_cards_and_phones_match_the_plain_patterns():
    """Random digits and signs, made up for the test."""
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    pick = random.Random(8)
    for _ in range(3000):
        text = "".join(pick.choice("0123456789012345678901234567890123456789 -+().x") for _ in range(60))
        found = personal.find_values(text)
        cards = [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                 if 12 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(d)]
        phones = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert [s[1:] for s in found if s[0] == "card"] == cards and [s[1:] for s in found if s[0] == "phone"] == phones


def test_disclosure_matches_a_plain_count(spark):
    """Made-up addresses among rare and common words, counted document by document."""
    import math
    pick = random.Random(3)
    docs = []
    for i in range(400):
        words = [pick.choice("abcdefgh") * 3 + pick.choice("xyz") * pick.randrange(1, 9) for _ in range(12)]
        if i % 4 == 0:
            words.insert(pick.randrange(12), f"user{i % 40}@example.org")
            words.append("secret" + "abcdefghij"[i % 40 // 4])
        docs.append(" ".join(words))
    docs += docs[:30]
    held, contexts, uses = {}, {}, {}
    for d in docs:
        found = personal.find_values(d)
        for term in set(re.findall(r"[a-z]{3,}", d)):
            uses[term] = uses.get(term, 0) + 1
        for _, a, b in found:
            near = " ".join([*re.findall("[a-z]{3,}", d[:a])[-5:], "|", *re.findall("[a-z]{3,}", d[b:])[:5]])
            held.setdefault(d[a:b], []).append((near, set(re.findall("[a-z]{3,}", d[:a] + " " + d[b:]))))
    expected = {}
    for value, found in held.items():
        for term in set().union(*(t for _, t in found)):
            together = [c for c, t in found if term in t]
            n = len(set(together))
            evidence = len(together) * (1 - 1 / n)
            if n > 1 and math.log(evidence * len(docs) / (uses[term] * len(found))) / math.log(len(docs) / len(found)) >= 0.8:
                expected.setdefault(value, set()).add(term)
    values, terms = personal.disclosures(spark.createDataFrame([(d,) for d in docs], "text string"))
    got = {}
    for r in values.join(terms, "group").collect():
        got.setdefault(r.value, set()).add(r.term)
    assert got == expected and len(expected) > 5


def test_a_long_list_of_contacts(spark):
    """Ten thousand made-up addresses and as many words in two lists."""
    lines = [f"word{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)} u{i}@example.org" for i in range(10_000)]
    docs = [(0, "\n".join(lines)), (1, "\n".join(reversed(lines)))] + [(i, "nothing here") for i in range(2, 50)]
    rows = personal.remove_personal_data(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert all("@" not in r.text for r in rows) and sum(r.text == "nothing here" for r in rows) == 48
