"""Fixed patterns against Python's regular expressions, and contexts that reveal more. All data are made up."""

import hashlib
import random
import re
import time

from courtline.llm.identifiers import find_identifiers

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def base_places(text):
    found = [(m.start(), i, m.end(), kind) for i, kind in enumerate(PATTERNS) for m in re.finditer(PATTERNS[kind], text or "") if valid(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_base_spans_match_python(spark):
    chance = random.Random(15)
    bits = ["a@b.co", "a@b", "x_@y.z_q@r.s", "@", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "0001.2.3.4", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999",
            "+1 2", "é😀", "..", "7", " ", "-", "+", "word", "\n"]
    texts = ["".join(chance.choice(bits) for _ in range(chance.randint(0, 12))) for _ in range(800)] + [None, "", "1" * 50_000, "a." * 20_000, "a@" + "b." * 20_000 + "c"]
    rows = find_identifiers(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string"), min_values=10**6).collect()
    assert len(rows) == len(texts)
    for r in rows:
        places = base_places(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(places.encode()).hexdigest() and r.spans == places
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(re.findall(f"{k}:", places)) for k in PATTERNS]


def test_contexts_reveal_unseen_forms(spark):
    docs = [(i, f"Please call me on +1 555 010 {1000 + i} today") for i in range(20)]
    docs += [(50, "please call me on 555-010-77 today"), (51, "the room number is 555-010-78 today"), (52, "built in 1999a for you")]
    rows = {r.doc_id: r for r in find_identifiers(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert rows[50].spans == "phone:18:28" and rows[50].n_phone == 0
    assert rows[51].spans == rows[52].spans == "" and rows[3].spans == "phone:18:33"
    assert find_identifiers(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_contexts_reveal_forms_at_sentence_ends_and_in_groups(spark):
    docs = [(i, f"Please call me on +1 555 010 {1000 + i} today") for i in range(60)]
    forms = ["555-0134", "AB12345", "555 010 77", "020 7946 0958", "(020) 7946 0958", "(020)7946-0958", "030/1234 567", "555 (010) 77"]
    ends = [".", "-", "/", "...", ",", ")", "", " today", ". 12 of us wait"]
    cases = {100 + i: (form, end) for i, (form, end) in enumerate((f, e) for f in forms[:4] for e in ends)}
    cases |= {200 + i: (form, ".") for i, form in enumerate(forms[4:])}
    # A neighbour that is an identifier itself, or another word, stays apart.
    cases |= {300: ("5550134", " 12ab"), 301: ("5550135", " 10@example.org")}
    docs += [(i, f"please call me on {form}{end}") for i, (form, end) in cases.items()]
    docs += [(400, "please call me on 5550136 10.0.0.1"), (401, "please call me on 12."), (402, "the room is 555 010 78.")]
    rows = {r.doc_id: r.spans for r in find_identifiers(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for i, (form, _) in cases.items():
        assert rows[i].split(",")[0] == f"phone:18:{18 + len(form)}", docs[i - 100]
    assert rows[400] == "phone:18:25,ip:26:34" and rows[401] == rows[402] == ""


def test_many_identifiers_in_one_text(spark):
    """A server log of a megabyte takes seconds, since the work grows with its matches only."""
    log = "".join(f"client {i % 250}.{i // 250 % 250}.7.9 port a{i}b. " for i in range(40_000))
    started = time.monotonic()
    row = find_identifiers(spark.createDataFrame([(1, log), (2, "client a7b.")], "doc_id long, text string")).where("doc_id = 1").first()
    assert row.n_ip == 40_000 and row.base_sha256 == hashlib.sha256(base_places(log).encode()).hexdigest()
    assert time.monotonic() - started < 120
