"""Personal data: patterns for identifiers, and the terms that give an identifier away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.  Each of their
values is a protected entity.  A term that keeps turning up beside one entity reveals it even
where the identifier itself is hidden.  How much it reveals is measured over the whole corpus as
the information about the entity that is still missing once the term is known: the surprisal
-log2 p(entity | term), where p is the part of the term's places that are beside the entity.  Terms
that leave less than a threshold are generalised, and below a lower one removed, wherever they
occur in any text.  Text without the term changes neither, so a growing corpus hides no further words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlake.llm.tables import settled
from alertlake.sources.tables import read_table

#: Patterns by kind.  They take what they can without backtracking, so long runs cost linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this can't hold the kind.
_NEEDS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){15}", "phone": r"\+[0-9]"}
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
#: Characters on either side of an entity in which terms count as beside it.
NEARBY = 60
#: Different surroundings in which a term must stand beside an entity before it is judged.
SUPPORT = 3
#: Bits missing about an entity, up to which a term is generalised, and up to which it is removed.
GENERALISE, REMOVE = 1.0, 0.15
#: Copies of a text that one task joins, where a text has more than a ten-thousandth of all rows.
COPIES = 1000
_TERM = r"\p{L}{3,}"
_SPAN = "array<struct<start:int,end:int,value:string>>"


def _spans(text: Column, found: Column, pattern: str | Column) -> Column:
    """Start, end (code points, exclusive) and value of the matches ``found`` in ``text``, in linear time."""
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    matches = F.zip_with(gaps, found, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    listed = F.aggregate(
        matches, F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("out")),
        lambda s, m: F.struct(
            (s["at"] + m["gap"] + F.length(m["value"])).alias("at"),
            F.array_append(s["out"], F.struct((s["at"] + m["gap"]).alias("start"),
                                              (s["at"] + m["gap"] + F.length(m["value"])).alias("end"),
                                              m["value"].alias("value"))).alias("out")),
        lambda s: s["out"])
    return F.when(F.size(found) > 0, listed).otherwise(F.array().cast(_SPAN))


def _is_valid(kind: str):
    """The test that a span of ``kind`` must pass."""
    def valid(span: Column) -> Column:
        digits = F.regexp_replace(span["value"], "[^0-9]", "")
        if kind == "ip":
            return F.rlike(span["value"], F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        if kind == "card":
            return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
        if kind == "phone":
            return F.length(digits).between(8, 15)
        return F.lit(True)
    return valid


def _labelled(kind: str, label: str) -> Column:
    """The spans of a column as start, end and label."""
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(label).alias("label")))


def _written(kind: str, name: str) -> Column:
    """The spans of a column as ``name:start:end``."""
    return F.transform(kind, lambda s: F.concat_ws(":", F.lit(name), s["start"], s["end"]))


def with_identifiers(texts: DataFrame) -> DataFrame:
    """``texts`` (which has ``text``) with a column of spans for each kind of identifier."""
    nothing = F.array().cast("array<string>")
    texts = texts.withColumns({f"{k}_found": F.when(F.rlike("text", F.lit(_NEEDS[k])), F.regexp_extract_all("text", F.lit(p), F.lit(0)))
                               .otherwise(nothing) for k, p in PATTERNS.items()})
    texts = texts.withColumns({k: F.filter(_spans(F.col("text"), F.col(f"{k}_found"), p), _is_valid(k)) for k, p in PATTERNS.items()})
    return texts.drop(*[f"{k}_found" for k in PATTERNS])


def _text_key(text: Column) -> list[Column]:
    """128 bits that stand for a text: equal texts have the same spans."""
    return [F.xxhash64(text).alias("k1"), F.xxhash64(F.lit("second"), text).alias("k2")]


def _words() -> Column:
    """The runs of letters in ``text``."""
    return F.split("text", r"[^\p{L}]+")


def _term(word: str) -> Column:
    """What stands for a word in any case."""
    return F.xxhash64(F.lower(word))


def marked_texts(docs: DataFrame) -> DataFrame:
    """Per document: id, key of the text, identifier spans, and each entity with what surrounds it.  Written to disk.

    ``entities`` holds the entity's hash, its surroundings to the left and right without the words
    that their ends cut, and where these start.
    """
    found = with_identifiers(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))

    def beside(kind: str) -> Column:
        def one(s: Column) -> Column:
            left = F.regexp_replace(F.substring(F.col("text"), F.greatest(s["start"] + 1 - NEARBY, F.lit(1)),
                                                F.least(s["start"], F.lit(NEARBY))), r"^\p{L}+", "")
            right = F.regexp_replace(F.substring(F.col("text"), s["end"] + 1, F.lit(NEARBY)), r"\p{L}+$", "")
            return F.struct(F.xxhash64(F.lit(kind), F.lower(s["value"])).alias("entity"), F.array(
                F.struct(left.alias("text"), (s["start"] - F.length(left)).alias("at")),
                F.struct(right.alias("text"), s["end"].alias("at"))).alias("sides"))
        return F.transform(kind, one)

    return settled(found.select(
        "doc_id", *_text_key(F.col("text")), F.length("text").alias("size"),
        *[F.transform(k, lambda s: F.struct(s["start"], s["end"])).alias(k) for k in PATTERNS],
        F.concat(*[beside(k) for k in PATTERNS]).alias("entities")), "private-data")


def telling_terms(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """Terms that reveal an entity: ``term`` (hash) and ``missing``, the bits about the entity that the term leaves open.

    Written to disk, so that its size is known when it is joined with every word of the corpus.
    """
    sides = (marked.where(F.size("entities") > 0).select(F.explode("entities").alias("e"))
             .select("e.entity", F.xxhash64("e.sides").alias("around"), F.explode("e.sides").alias("side")))
    near = (sides.select("entity", "around", F.explode(F.regexp_extract_all("side.text", F.lit(_TERM), F.lit(0))).alias("word"))
            .select("entity", "around", _term("word").alias("term")))
    pairs = (near.groupBy("entity", "term", "around").agg(F.count("*").alias("n"))
             .groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count("*").alias("support"))
             .where(F.col("support") >= SUPPORT))
    # Every word of the corpus is counted; only hashes and counts are exchanged.
    words = (docs.select(F.explode(_words()).alias("word")).where(F.length("word") >= 3)
             .groupBy(_term("word").alias("term")).agg(F.count("*").alias("of_term")))
    missing = F.log2(F.greatest("of_term", "together") / F.col("together"))
    telling = pairs.join(words, "term").select("term", missing.alias("missing")).where(F.col("missing") <= GENERALISE)
    return settled(telling.groupBy("term").agg(F.min("missing").alias("missing")), "private-data")


def revealing_terms(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """Every occurrence of a telling term, by text: ``k1``, ``k2``, ``terms``.  Written to disk.

    A term span is start, end and ``missing``.  Copies of a text are searched once.
    """
    texts = docs.select(*_text_key(F.col("text")), "text")
    # The telling words of each text, as they are written there.
    held = (texts.select("k1", "k2", F.explode(F.array_distinct(_words())).alias("word")).where(F.length("word") >= 3)
            .withColumn("term", _term("word")).join(telling_terms(docs, marked), "term")
            .groupBy("k1", "k2").agg(F.collect_set(F.struct("word", "missing")).alias("words")))
    # Only texts that hold one are searched for the places.  Each task passes on one copy of a text.
    held = settled(held, "private-data")
    one = with_facts(texts, held.select("k1", "k2", F.lit(True).alias("holds")), "inner").groupBy("k1", "k2").agg(F.min("text").alias("text"))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("words.word", "|"), F.lit(r")(?!\p{L})"))
    found = one.join(held, ["k1", "k2"]).withColumn("pattern", pattern)
    found = found.withColumn("found", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)))
    bits = F.map_from_entries("words")
    terms = F.transform(_spans(F.col("text"), F.col("found"), F.col("pattern")), lambda t: F.struct(
        t["start"].alias("start"), t["end"].alias("end"), F.element_at(bits, t["value"]).alias("missing")))
    return settled(found.select("k1", "k2", terms.alias("terms")), "private-data")


def with_facts(rows: DataFrame, facts: DataFrame, how: str) -> DataFrame:
    """``rows`` joined with one row of ``facts`` for each text key (k1, k2), where one text may make up most rows.

    The rows of a very common text are dealt over several tasks, each with its own copy of the fact.
    """
    key = ["k1", "k2"]
    counted = rows.groupBy(*key).agg(F.count("*").alias("copies"))
    limit = F.greatest(F.lit(COPIES), F.floor(F.lit(rows.count()) / 10_000))
    # At most 10,000 texts can have over a ten-thousandth of all rows each.
    common = F.broadcast(settled(counted.where(F.col("copies") > limit).select(*key, F.ceil(F.col("copies") / limit).alias("parts")), "private-data"))
    number = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.coalesce("parts", F.lit(1)))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))
    dealt = rows.join(common, key, "left").withColumn("part", number).drop("parts")
    return dealt.join(facts.join(common, key, "left").withColumn("part", every).drop("parts"), [*key, "part"], how).drop("part")


def _clear_terms() -> Column:
    """The term spans that no identifier covers."""
    base = F.concat(*PATTERNS)
    return F.filter(F.coalesce("terms", F.array().cast("array<struct<start:int,end:int,missing:double>>")),
                    lambda t: ~F.exists(base, lambda b: (t["start"] < b["end"]) & (b["start"] < t["end"])))


def private_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, spans of each kind of identifier, and ``terms`` for every document.

    Null texts are empty.  Repeated rows stay; other columns are ignored.
    """
    marked = marked_texts(docs)
    return with_facts(marked.drop("entities"), revealing_terms(docs, marked), "left").select("doc_id", *PATTERNS, _clear_terms().alias("terms"))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data taken out of ``text``; all other columns stay as they are.

    Identifiers become ``[email]``, ``[ip]``, ``[card]`` or ``[phone]``.  A revealing term becomes
    ``[name]`` if it starts with a capital and ``[word]`` if not, or goes if it reveals too much.
    Null texts stay null.
    """
    marked = marked_texts(docs)
    hidden = (marked.where(F.size("entities") > 0).drop("doc_id", "size", "entities").dropDuplicates(["k1", "k2"])
              .join(revealing_terms(docs, marked), ["k1", "k2"], "full")
              .withColumns({k: F.coalesce(k, F.array().cast("array<struct<start:int,end:int>>")) for k in PATTERNS}))
    named = [_labelled(k, f"[{k}]") for k in PATTERNS]
    terms = F.transform(_clear_terms(), lambda t: F.struct(
        t["start"].alias("start"), t["end"].alias("end"), F.when(t["missing"] > REMOVE, F.lit("[term]")).otherwise(F.lit("")).alias("label")))
    hidden = hidden.select("k1", "k2", F.array_sort(F.concat(*named, terms)).alias("hidden"))
    k1, k2 = _text_key(F.col("text"))
    text = F.col("text")

    def hide(s: Column, x: Column) -> Column:
        general = F.when(F.rlike(F.substring(text, x["start"] + 1, F.lit(1)), F.lit(r"\p{Lu}")), "[name]").otherwise("[word]")
        label = F.when(x["start"] < s["at"], "").when(x["label"] == "[term]", general).otherwise(x["label"])
        kept = F.substring(text, s["at"] + 1, F.greatest(x["start"] - s["at"], F.lit(0)))
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.concat(s["out"], kept, label).alias("out"))

    clean = F.aggregate("hidden", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), hide,
                        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(row, k1, k2, "text")
    joined = with_facts(rows, settled(hidden, "private-data"), "left")
    joined = joined.withColumn("clean", F.when(F.col("hidden").isNull(), text).otherwise(clean))
    return joined.select(*[F.col("clean").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_private_data(spark, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and a digest of the identifiers' places."""
    base = F.concat(*[_written(k, k) for k in PATTERNS])
    return private_spans(read_table(spark, folder, "documents")).select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(base, _written("terms", "term")), ",").alias("spans"))
