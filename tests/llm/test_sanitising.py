import hashlib
import random
import re

from pyspark.sql import functions as F

from heliotel.llm.sanitising import sanitised, span_digest, term_counts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split(".")) \
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15:
                out.append((kind, m.start(), m.end()))
    return out


def made_texts():
    """Invented texts dense with parts of addresses and numbers; none of them is real."""
    rng = random.Random(11)
    parts = ["a@b.c", "x.y@mail-1.example.com", "@", ".", "..", "1.2.3.4", "256.1.1.1", "1.2.3.4.5.6.7.8", "007.0.0.1", " ", " ",
             "4111 1111 1111 1111", "4111111111111112", "5500-0000-0000-0004", "+49 (30) 1234-5678", "+1", "-", "é😀", "\n", "_",
             "12", "word", "%", "340000000000009", "+", "+123456789012345678"]
    return [None, "", *("".join(rng.choice(parts) for _ in range(rng.choice([3, 8, 25]))) for _ in range(600)),
            "x" * 2000 + "@" + "1" * 2000, "a@b" + ".c" * 5000, "1 " * 9000, "\U0001F600 a@b.c " * 900]


def test_spans_equal_a_plain_search(spark):
    rows = list(enumerate(made_texts()))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows + rows[5:9]], "doc_id bigint, text string, start int")
    found = span_digest(docs.repartition(4), generalise_from=2).collect()
    assert len(found) == len(rows) + 4
    texts = dict(rows)
    for r in found:
        spans = plain_spans(texts[r.doc_id])
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r.spans == written and r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == s[0] for s in spans) for k in PATTERNS]
    assert span_digest(docs.limit(0)).count() == 0


def test_texts_without_their_spans(spark):
    rows = list(enumerate(made_texts()))
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id bigint, text string, spans string")
    for r in sanitised(docs, generalise_from=2).collect():
        text, hidden = dict(rows)[r.doc_id], {}
        for kind, a, b in sorted(plain_spans(text), key=lambda s: (s[1], s[2])):
            free = [i for i in range(a, b) if i not in hidden]
            hidden |= dict.fromkeys(range(a, b), "") | ({free[0]: f"[{kind.upper()}]"} if free else {}) \
                | {i: hidden[i] for i in range(a, b) if i in hidden}
        assert r.spans == "kept"
        assert r.text == (None if text is None else "".join(hidden.get(i, c) for i, c in enumerate(text)))


def test_telling_terms(spark):
    """An invented nickname stands by one address only; a common word stands everywhere."""
    rows = [f"number {i} wrote zorro a@b.c today and left" for i in range(60)] + [f"number {i} wrote of today" for i in range(1200)]
    rows += ["ZORRO"] + ["kim q@r.s"] * 9
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    texts = {r.doc_id: r.text for r in sanitised(docs, remove_from=0.975).collect()}
    assert texts[0] == "number 0 wrote [TERM] [EMAIL] today  " and texts[200] == rows[200]
    assert texts[1260] == "[TERM]" and texts[1265] == "[TERM] [EMAIL]"


def test_telling_terms_far_from_the_value(spark):
    """A made-up name at the top of two texts, its made-up address at the bottom."""
    long = "they wrote of today " * 5000
    rows = [f"Éva Quill\n{long}\nquill@b.c", "éva of today: quill@b.c"] + [f"they wrote of today {i}" for i in range(1000)]
    docs = spark.createDataFrame(list(enumerate([*rows, "😀 of éva, today"])), "doc_id bigint, text string")
    texts = {r.doc_id: r.text for r in sanitised(docs).collect()}
    assert texts[0] == f"[TERM] [TERM]\n{long}\n[EMAIL]" and texts[1] == "[TERM] of today: [EMAIL]"
    assert texts[2] == rows[2] and texts[1002] == "😀 of [TERM], today"


def test_more_texts_hide_no_more_terms(spark):
    """Made-up rare words: one stands in a text with an address and in a text without."""
    rows = ["ada wrote of marmots a@b.c"] + [f"they wrote of marmots and number {i}" for i in range(3)] + ["they wrote of today"] * 3
    schema = "doc_id bigint, text string"
    small = spark.createDataFrame(list(enumerate(rows)), schema)
    more = small.unionByName(spark.range(100, 20000).selectExpr("id as doc_id", "concat('unrelated remark ', id) as text"))
    few, many = ({r.doc_id: r.text for r in sanitised(d).where("doc_id < 100").collect()} for d in (small, more))
    assert few == many == dict(enumerate(rows)) | {0: "[TERM] wrote of marmots [EMAIL]"}


def test_terms_of_many_texts_are_judged(spark):
    """A made-up name stands by one made-up address in 300 texts and nowhere else."""
    rows = [f"remark {i} of quillon: quillon@b.c" for i in range(300)] + [f"remark {i} of today" for i in range(900)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    texts = {r.doc_id: r.text for r in sanitised(docs).collect()}
    assert texts[7] == "remark 7 of : [EMAIL]" and texts[1000] == rows[1000]


def test_terms_are_counted_without_shuffling_texts(spark):
    """Invented remarks, some of them copied three or seven times."""
    rows = [f"remark {'abcdefghij'[i % 10]} of today" for i in range(10)] + ["copied Remark"] * 3 + ["copied remark remark"] * 7 + [None, None, ""]
    texts = spark.createDataFrame([(r,) for r in rows], "text string").select(F.xxhash64("text").alias("text_id"), "text")
    words = spark.createDataFrame([("remark",), ("copied",), ("today",), ("c",)], "word string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    found = term_counts(texts)
    plan = found._jdf.queryExecution().executedPlan().toString()
    counts = {r.word: r.n_term for r in found.join(words, F.xxhash64("word") == F.col("term")).collect()}
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert counts == {"remark": 12, "copied": 2, "today": 10, "c": 1}
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_long_runs_take_linear_time(spark):
    docs = spark.createDataFrame([(1, "x" * 400_000 + "@" + "1" * 400_000 + " " + "1." * 200_000)], "doc_id bigint, text string")
    assert span_digest(docs).first().n_email == 0
