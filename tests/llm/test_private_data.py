"""Identifiers against Python's regular expressions; terms that reveal an entity."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from alertlake.llm import private_data
from alertlake.llm.private_data import document_private_data, private_spans, sanitised

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def plain_spans(text):
    out = {}
    for kind, pattern in PLAIN.items():
        out[kind] = []
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                out[kind].append(m.span())
    return out


def test_documents(spark, docs_folder, odd_folder):
    for folder in docs_folder, odd_folder:
        texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        got = document_private_data(spark, folder).collect()
        assert len(got) == len(texts)
        for r in got:
            spans = plain_spans(texts[r.doc_id])
            assert tuple(r)[1:5] == tuple(map(len, spans.values()))
            base = ",".join(f"{k}:{a}:{b}" for k, s in spans.items() for a, b in s)
            assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
            assert r.spans.startswith(base)


def test_odd_texts(spark):
    # Made-up strings of the characters that identifiers are made of.
    rng = random.Random(7)
    texts = ["".join(rng.choices(a, k=60)) for a in ["a@b.c_-", "0123. ", "+12 (3).-4", "é1 2-3@x.y", "25.0"] for _ in range(150)]
    texts += [None, "", "4" * 60_000, "a" * 60_000, "a.b" * 30_000 + "@c.d", "1.2" * 20_000, "+1" + "(" * 60_000,
              "4111 1111 1111 1111, 4111111111111112", "0000255.1.1.001 256.1.1.1"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, email string, k1 int")
    for r in private_spans(docs).collect():
        assert {k: [(s.start, s.end) for s in r[k]] for k in PLAIN} == plain_spans(texts[r.doc_id] or ""), texts[r.doc_id]


def people(spark):
    """Made-up notes: one name always stands beside one address, other words occur everywhere."""
    rng = random.Random(1)
    common = "some words that every note has in any order again".split()
    note = lambda: " ".join(rng.choices(common, k=12))
    texts = [f"{note()} Zebulon {note()[:20]} z.b@mail.example {note()}" for _ in range(6)] + [note() for _ in range(300)]
    return spark.createDataFrame([(i, t, "k") for i, t in enumerate([*texts, None, "", texts[0]])], "doc_id int, text string, k1 string")


def test_terms_that_reveal_an_address_go(spark):
    docs = people(spark)
    clean = {r.doc_id: r for r in sanitised(docs).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(clean) == len(texts) and sanitised(docs).schema.names == docs.schema.names
    for i, t in texts.items():
        want = t.replace("z.b@mail.example", "[email]").replace("Zebulon", "") if t else t
        assert clean[i].text == want and clean[i].k1 == "k"
    terms = {r.doc_id: r.terms for r in private_spans(docs).collect()}
    assert all([texts[i][t.start:t.end] for t in s] == (["Zebulon"] if "Zebulon" in (texts[i] or "") else []) for i, s in terms.items())


def test_terms_go_wherever_they_occur(spark):
    # Made-up notes: the name also stands far from the address, and in texts without it.
    docs = people(spark)
    far = "some words that every note has " * 20
    more = [(900, f"ZEBULON, {far} z.b@mail.example {far} (zebulon)", "k"), (901, f"{far}Zebulon", "k"), (902, "Zebulons Zebulon2", "k")]
    docs = docs.union(spark.createDataFrame(more, docs.schema))
    clean = {r.doc_id: r.text for r in sanitised(docs).where("doc_id >= 900").collect()}
    assert all("zebulon" not in clean[i].lower() for i in (900, 901)) and clean[902].startswith("Zebulons ") and clean[902].endswith("2")
    spans = {r.doc_id: [t[:2] for t in r.terms] for r in private_spans(docs).where("doc_id >= 900").collect()}
    assert spans == {i: [m.span() for m in re.finditer(r"(?i)zebulon(?![a-z])", t)] for i, t, _ in more}


def test_unrelated_text_hides_no_further_word(spark):
    """Made-up notes: one word is beside an address in a third of its places, another in two thirds."""
    rng = random.Random(3)
    filler = lambda n=14: " ".join(f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}x" for _ in range(n))
    texts = [f"{filler()} often mostly a.b@mail.example {filler()}" for _ in range(6)]
    texts += [f"{filler()} often {filler()}" for _ in range(12)] + [f"{filler()} mostly {filler()}" for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    more = docs.union(spark.createDataFrame([(1000 + i, filler(60)) for i in range(3000)], docs.schema))
    small, large = ({r.doc_id: r.text for r in sanitised(d).where("doc_id < 1000").collect()} for d in (docs, more))
    assert small == large and all("often" in t for i, t in small.items() if "often" in texts[i])
    assert not any("mostly" in t for t in small.values()) and "[word]" in small[0]


def test_telling_terms_equal_a_plain_count(spark, docs_folder):
    docs = spark.read.parquet(f"{docs_folder}/documents.parquet").select("doc_id", "text")
    texts, near, places = [r.text or "" for r in docs.collect()], {}, {}
    size = private_data.NEARBY
    for text in texts:
        for w in re.findall(r"[^\W\d_]+", text):
            places[w.lower()] = places.get(w.lower(), 0) + 1
        for kind, spans in plain_spans(text).items():
            for a, b in spans:
                sides = re.sub(r"^[^\W\d_]+", "", text[max(0, a - size):a]), re.sub(r"[^\W\d_]+$", "", text[b:b + size])
                around = sides[0], a - len(sides[0]), sides[1], b
                for w in re.findall(r"[^\W\d_]{3,}", sides[0]) + re.findall(r"[^\W\d_]{3,}", sides[1]):
                    near.setdefault((kind, text[a:b].lower(), w.lower()), []).append(around)
    want = {w for (_, _, w), held in near.items() if len(set(held)) >= private_data.SUPPORT and 2 * len(held) >= places[w]}
    marked = private_data.marked_texts(docs)
    got = {r.term for r in private_data.telling_terms(docs, marked).collect()}
    hashes = {r.term for r in spark.createDataFrame([(w,) for w in want], "word string").select(private_data._term("word").alias("term")).collect()} if want else set()
    assert got == hashes


def test_a_common_text_is_spread(spark):
    """A text with most of all rows is joined by several tasks, and every row keeps its fact."""
    session = spark.newSession()
    for name, value in {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}.items():
        session.conf.set(name, value)
    rows = session.range(40_000).selectExpr("IF(id % 10 < 9, 1L, id) AS k1", "7L AS k2", "id")
    facts = rows.select("k1", "k2").distinct().selectExpr("k1", "k2", "k1 * 2 AS fact")
    got = private_data.with_facts(rows, facts, "left").withColumn("task", F.spark_partition_id())
    assert got.where("fact = 2 * k1").count() == got.select("id").distinct().count() == 40_000
    assert max(r["count"] for r in got.groupBy("task").count().collect()) < 10_000


def test_overlapping_identifiers_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "call +1 4111 1111 1111 or a@1.2.3.4 now")], "doc_id int, text string")
    assert sanitised(docs).first().text == "call [phone] or [email] now"
    assert sanitised(docs.where(F.lit(False))).count() == private_spans(docs.limit(0)).count() == 0
