"""Removes personal data, and words that would give it away.

Addresses and numbers are found by pattern.  The words of the texts that hold them are
then judged by what they disclose.  A term and a value disclose each other by

    exp(PMI(term; value) - (-log p(term, value))) = n(both)**2 / (n(term) * n(value))

with n counted over distinct texts: 1 if neither ever stands without the other, less the more
often they do.  Texts that hold neither don't matter, so a growing corpus hides no more ordinary words.
``DOUBT`` texts that hold the term alone are added, as what was seen once or twice is weak evidence.
However many texts a term stands in, it is judged.  Terms above one threshold are replaced by a
general word wherever they occur, those above a higher one are removed.
Only built-in column functions are used, so all the work stays in Spark's own operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliotel.llm.texts import stored

# Each pattern starts only where a run of its first characters starts (or a match ended), and
# never gives characters back: the matches are the same, in time linear in the text.
_LOCAL, _DOMAIN = "A-Za-z0-9._%+-", "[A-Za-z0-9-]++"
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@{_DOMAIN}(?:\.{_DOMAIN})++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for a pattern to be worth trying.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][0-9 -]{11}", "phone": r"\+[0-9]"}
ORDER = [*PATTERNS, "general", "removed"]
LABELS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "general": "[TERM]", "removed": ""}
GENERALISE_FROM, REMOVE_FROM, DOUBT = 0.5, 0.95, 1
# Tables of up to so many rows are sent to every executor; larger ones are joined by a shuffle.
SENT_ROWS = 1_000_000
_CHUNK = 4096
_LETTER = r"[\p{L}\p{M}]"


def _valid(kind: Column, match: Column) -> Column:
    """The checks beyond the pattern: address parts up to 255, digit counts, and the Luhn sum of cards."""
    part = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    digits = F.regexp_replace(match, "[^0-9]", "")

    def added(total: Column, digit: Column) -> Column:
        value = digit.cast("int")
        doubled = F.when(value > 4, 2 * value - 9).otherwise(2 * value)
        return F.struct((total["sum"] + F.when(total["even"], doubled).otherwise(value)).alias("sum"),
                        (~total["even"]).alias("even"))

    luhn = F.aggregate(F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), F.lit(0)),
                       F.struct(F.lit(0).alias("sum"), F.lit(False).alias("even")), added, lambda total: total["sum"])
    return (F.when(kind == "ip", match.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(kind == "card", F.when(F.length(digits).between(13, 19), luhn % 10 == 0).otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def personal_data(docs: DataFrame) -> DataFrame:
    """Every address and number found by pattern: doc_id, text_id, kind, start, end, value.

    Places are in code points, the end is exclusive.
    Rows that repeat both doc_id and text are reported once.
    """
    tried = lambda kind, found: F.when(F.col("text").rlike(HINTS[kind]), found)
    kinds = docs.select("doc_id", F.xxhash64("text").alias("text_id"), *(
        tried(k, F.regexp_extract_all("text", F.lit(p), F.lit(0))).alias(f"m_{k}") for k, p in PATTERNS.items()), *(
        tried(k, F.split("text", p, -1)).alias(f"t_{k}") for k, p in PATTERNS.items()))
    before = Window.partitionBy("doc_id", "text_id", "kind").orderBy("i")
    # The texts between the matches tell where each match stands.
    return (kinds.where(" or ".join(f"size(m_{k}) > 0" for k in PATTERNS))
            .select("doc_id", "text_id", F.explode(F.array(*(
                F.struct(F.lit(k).alias("kind"), F.col(f"m_{k}").alias("m"), F.col(f"t_{k}").alias("t")) for k in PATTERNS))).alias("f"))
            .select("doc_id", "text_id", "f.*").where("size(m) > 0")
            .select("doc_id", "text_id", "kind", F.posexplode(F.arrays_zip("m", "t")).alias("i", "x"))
            .where("x.m is not null")
            .select("doc_id", "text_id", "kind", "i", F.col("x.m").alias("value"), F.length("x.t").alias("gap"))
            .dropDuplicates(["doc_id", "text_id", "kind", "i"])
            .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(before))
            .withColumn("start", F.col("end") - F.length("value"))
            .where(_valid(F.col("kind"), F.col("value")))
            .select("doc_id", "text_id", "kind", "start", "end", "value"))


def _term(word: Column) -> Column:
    """Words that differ only in case are one term, known by its hash."""
    return F.xxhash64(F.lower(word))


def text_terms(texts: DataFrame, *kept: str) -> DataFrame:
    """The distinct terms of each row's text: the columns to keep, and term."""
    words = F.regexp_extract_all("text", F.lit(f"{_LETTER}+"), F.lit(0))
    return texts.select(*kept, F.explode(F.array_distinct(F.transform(F.array_distinct(words), _term))).alias("term"))


def _sent(table: DataFrame) -> DataFrame:
    """A stored table to join with texts: sent to every executor if it is small, so that no text is shuffled."""
    return F.broadcast(table) if table.count() <= SENT_ROWS else table


def term_counts(texts: DataFrame) -> DataFrame:
    """In how many distinct texts each term stands: term, n_term.  Takes text_id and text.

    Equal texts count once, so copies of a text don't make its words telling: each copy counts for its share.
    """
    copies = stored(texts.groupBy("text_id").agg(F.count("*").alias("copies")).where("copies > 1"), "text-copies")
    shares = F.coalesce(F.round(F.sum(1 / F.col("copies"))), F.lit(0)).cast("bigint")
    return (text_terms(texts.join(_sent(copies), "text_id", "left"), "copies")
            .groupBy("term").agg((F.count_if(F.col("copies").isNull()) + shares).alias("n_term")))


def disclosing_terms(docs: DataFrame, found: DataFrame, generalise_from: float, remove_from: float, doubt: float) -> DataFrame:
    """The terms that give a value away, wherever in a text both stand: term, kind."""
    held = found.select("value", "text_id").distinct()
    # Values that stand in the same texts are disclosed by the same terms, and judged as one.
    same = held.groupBy("value").agg(F.count("*").alias("n_value"), F.bit_xor("text_id").alias("a"), F.bit_xor(F.xxhash64("text_id")).alias("b"))
    groups = held.join(same, "value").select("text_id", "n_value", F.struct("n_value", "a", "b").alias("values")).distinct()
    texts = docs.select(F.xxhash64("text").alias("text_id"), "text")
    # Stored by itself, as what it shuffles would otherwise stay on disk until all terms are judged.
    n_term = stored(term_counts(texts), "term-counts")
    most = stored(groups.groupBy("text_id").agg(F.max("n_value").alias("most")), "holding-texts")
    holding = text_terms(texts.join(_sent(most), "text_id").distinct(), "text_id", "most")
    disclosed = lambda both: both * both / ((F.col("n_term") + doubt) * F.col("n_value"))

    # Pairs that couldn't disclose enough, even if one never stood without the other, go before they are counted.
    # So do terms in too many texts for even the most frequent value beside them.
    return (holding.join(n_term, "term").where(F.col("most") >= generalise_from * (F.col("n_term") + doubt)).drop("most")
            .join(groups, "text_id")
            .where(disclosed(F.least("n_value", "n_term")) >= generalise_from)
            .groupBy("term", "n_term", "n_value", "values").agg(F.count("*").alias("both"))
            .groupBy("term").agg(F.max(disclosed(F.col("both"))).alias("disclosed")).where(F.col("disclosed") >= generalise_from)
            .select("term", F.when(F.col("disclosed") >= remove_from, "removed").otherwise("general").alias("kind")))


def _cut(pieces: DataFrame, chars: int) -> DataFrame:
    """Cuts pieces of text after about so many characters, never inside a word."""
    cut = F.regexp_extract_all("piece", F.lit(rf"(?s).{{1,{chars}}}{_LETTER}*+"), F.lit(0))
    return (pieces.select("doc_id", "text_id", "base", cut.alias("cut"))
            .select("doc_id", "text_id", "base", F.transform("cut", F.length).alias("sizes"), F.posexplode("cut").alias("i", "piece"))
            .select("doc_id", "text_id", F.expr("base + aggregate(slice(sizes, 1, i), 0L, (a, n) -> a + n)").alias("base"), "piece"))


def term_places(docs: DataFrame, telling: DataFrame) -> DataFrame:
    """Every place of the given terms in the documents: doc_id, text_id, kind, start, end."""
    pieces = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.lit(0).cast("bigint").alias("base"), F.col("text").alias("piece"))
    for chars in (1 << 13, 1 << 7):
        pieces = _cut(pieces, chars)
    words = pieces.select("*", F.posexplode(F.regexp_extract_all("piece", F.lit(f"{_LETTER}++"), F.lit(0))).alias("i", "word"))
    # Places are worked out for the words that are hidden only, each within its short piece.
    upto = F.slice(F.regexp_extract_all("piece", F.lit(rf"[^\p{{L}}\p{{M}}]*+{_LETTER}++"), F.lit(0)), 1, F.col("i") + 1)
    return (words.withColumn("term", _term(F.col("word"))).join(telling, "term")
            .withColumn("end", F.col("base") + F.length(F.array_join(upto, "")))
            .select("doc_id", "text_id", "kind", (F.col("end") - F.length("word")).alias("start"), "end"))


def private_spans(docs: DataFrame, generalise_from: float = GENERALISE_FROM, remove_from: float = REMOVE_FROM,
                  doubt: float = DOUBT) -> DataFrame:
    """All spans to hide, a row for each text that has any: doc_id, text_id and spans (rank, start, end, kind), sorted."""
    found = stored(personal_data(docs), "personal-data")
    telling = stored(disclosing_terms(docs, found, generalise_from, remove_from, doubt), "telling-terms")
    spans = found.select("doc_id", "text_id", "kind", "start", "end")
    if not telling.isEmpty():
        spans = spans.unionByName(term_places(docs, _sent(telling)).distinct())
    rank = F.array_position(F.array(*map(F.lit, ORDER)), F.col("kind"))
    # A word inside an address is hidden with it.
    inside = F.max(F.when(F.col("rank") <= len(PATTERNS), F.col("end"))).over(Window.partitionBy("doc_id", "text_id").orderBy("start"))
    return (spans.withColumn("rank", rank).withColumn("inside", inside)
            .where((F.col("rank") <= len(PATTERNS)) | F.col("inside").isNull() | (F.col("inside") < F.col("end")))
            .groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_list(F.struct("rank", "start", "end", "kind"))).alias("spans")))


def _with_spans(docs: DataFrame, spans: DataFrame, whole: bool = False) -> DataFrame:
    """own_id of each document and its spans; the ``whole`` document as one column, so names can't clash."""
    own = docs.select(*[F.struct(*docs.columns).alias("own")] * whole, F.col("doc_id").alias("own_id"),
                      F.xxhash64("text").alias("own_text"))
    return own.join(spans, F.col("own_id").eqNullSafe(F.col("doc_id_")) & (F.col("own_text") == F.col("text_id")), "left")


def span_digest(docs: DataFrame, **thresholds) -> DataFrame:
    """Counts and places of what is hidden in each text, to compare runs without showing the data.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 and spans for each input row.
    Spans are written as kind:start:end; base_sha256 covers those found by pattern.  A null or
    empty text has none.
    """
    spans = private_spans(docs, **thresholds).withColumnRenamed("doc_id", "doc_id_")
    written = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind))
    base = F.filter("spans", lambda s: s["rank"] <= len(PATTERNS))
    return _with_spans(docs, spans).select(
        F.col("own_id").alias("doc_id"),
        *(F.coalesce(number(k), F.lit(0)).cast("bigint").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(F.coalesce(written(base), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(written(F.col("spans")), F.lit("")).alias("spans"))


def sanitised(docs: DataFrame, **thresholds) -> DataFrame:
    """The documents with personal data and telling terms replaced in their texts; all else is unchanged.

    Where spans overlap, the first one's label stands and the others follow for what is left of them.
    """
    spans = private_spans(docs, **thresholds)
    before = Window.partitionBy("doc_id", "text_id").orderBy("start", "end", "rank").rowsBetween(Window.unboundedPreceding, -1)
    labels = F.create_map(*(F.lit(v) for pair in LABELS.items() for v in pair))
    apart = (spans.select("doc_id", "text_id", F.explode("spans").alias("s")).select("doc_id", "text_id", "s.*")
             .withColumn("start", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))).where("start < end")
             .groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_list(F.struct(
                 "start", "end", labels[F.col("kind")].alias("label")))).alias("spans"))
             .withColumnRenamed("doc_id", "doc_id_"))
    # Texts are rewritten in chunks, so that long ones take time in proportion to their length.
    hidden = F.expr(f"""array_join(transform(regexp_extract_all(own.text, '(?s).{{1,{_CHUNK}}}', 0), (c, i) -> aggregate(
        filter(spans, s -> s.end > i * {_CHUNK} and s.start < (i + 1) * {_CHUNK}),
        struct('' as done, 0L as at),
        (a, s) -> struct(
            concat(a.done, substring(c, int(a.at) + 1, int(greatest(s.start - i * {_CHUNK}, 0L) - a.at)),
                   if(s.start >= i * {_CHUNK}, s.label, '')) as done,
            least(s.end - i * {_CHUNK}, {_CHUNK}L) as at),
        a -> concat(a.done, substring(c, int(a.at) + 1)))), '')""")
    text = F.when(F.col("spans").isNull(), F.col("own.text")).otherwise(hidden)
    return _with_spans(docs, apart, whole=True).select(*(
        text.alias(c) if c == "text" else F.col("own")[c].alias(c) for c in docs.columns))


def document_private_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What must be hidden in each document before others may see it."""
    return span_digest(spark.read.parquet(f"{folder}/documents.parquet"))
