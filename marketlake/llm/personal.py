"""Personal data in texts, found with built-in functions only: fixed patterns, then identifiers learnt from context.

Seeds are the matches of the fixed patterns. Each stands in a lexical context (the word before it) and has a
shape (its characters by class). Contexts and shapes form a graph with the tokens they hold; confidence goes
back and forth over it a few times, and tokens of trusted contexts and shapes are reported as ``id`` spans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import saved, texts

KINDS = ("email", "ip", "card", "phone")
#: Possessive repeats and the start anchors give the matches of the plain patterns without retrying inside long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(f"^{_BYTE}(?:\\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _found(text: Column, kind: str, pattern: str, keep, span) -> Column:
    """Spans of the matches of ``pattern`` for which ``keep(match)`` holds, offsets in characters.

    The pieces between the matches give their places; ``span`` builds what is kept of one from the text
    before it, the match, its start and its end.
    """
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    empty = F.filter(F.array(span(F.lit(""), F.lit(""), F.lit(0), F.lit(0))), lambda x: F.lit(False))

    def step(state, x):
        start = state["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        more = F.concat(state["found"], F.array(span(x["before"], x["match"], start, end)))
        return F.struct(end.alias("at"), F.when(x["match"].isNotNull() & keep(x["match"]), more).otherwise(state["found"]).alias("found"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda state: state["found"])


def base_spans(text: Column) -> Column:
    """``array<struct<start, rank, end>>`` of the fixed patterns; ``rank`` is the place in ``KINDS``."""
    parts = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        found = _found(text, kind, pattern, lambda m, kind=kind: _valid(kind, m), lambda before, m, start, end, rank=rank: F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        sign = {"email": "@", "phone": "+", "ip": "."}.get(kind)
        parts.append(F.when(F.contains(text, F.lit(sign)), found).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int>>")) if sign else found)
    return F.array_sort(F.concat(*parts))


#: White-space-delimited tokens with a digit: what an identifier may look like.
TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
#: Tokens shorter than this are numbers of everyday text, longer ones are data.
LEAST_TOKEN, MOST_TOKEN = 7, 64
ROUNDS, TRUSTED, SUPPORT = 3, 0.75, 3


def _candidates(text: Column) -> Column:
    """Identifier-like tokens with the word before them and their shape: letters as ``a``, each digit as ``9``."""

    def span(before, token, start, end):
        shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(token, r"[.,;:!?)\"']+$", ""), r"\p{L}+", "a"), "[0-9]", "9")
        context = F.lower(F.regexp_extract(F.substring(before, -32, 32), r"(\S+)\s*$", 1))
        return F.struct(start.alias("start"), end.alias("end"), context.alias("context"), shape.alias("shape"))

    return _found(text, "id", TOKEN, lambda m: F.length(m).between(LEAST_TOKEN, MOST_TOKEN), span)


def _trusted(tokens: DataFrame) -> DataFrame:
    """Pairs of context and shape whose tokens are identifiers, from ``context, shape, seed`` rows.

    Trust starts as the share of seeds among the tokens of a shape. In each round a context takes the mean trust
    of the shapes it holds and hands it back to them; both are damped by ``SUPPORT`` unseen tokens, so a pattern
    met once proves little. Only counts per pattern move, whatever the number of texts.
    """
    edges = saved(tokens.groupBy("context", "shape").agg(F.count("*").alias("n"), F.sum("seed").alias("seeds")), "patterns")
    seeded = edges.groupBy("shape").agg((F.sum("seeds") / (F.sum("n") + SUPPORT)).alias("seeded"))
    shapes = seeded.withColumn("trust", F.col("seeded"))
    for _ in range(ROUNDS):
        contexts = edges.join(shapes, "shape").groupBy("context").agg((F.sum(F.col("n") * F.col("trust")) / (F.sum("n") + SUPPORT)).alias("given"))
        handed = edges.join(contexts, "context").groupBy("shape").agg((F.sum(F.col("n") * F.col("given")) / (F.sum("n") + SUPPORT)).alias("handed"))
        shapes = saved(seeded.join(handed, "shape").select("shape", "seeded", F.greatest("seeded", "handed").alias("trust")), "shapes")
    last = edges.join(shapes, "shape").join(contexts, "context")
    return last.where(F.greatest("trust", "given") >= TRUSTED).select("context", "shape")


def personal_spans(documents: DataFrame) -> DataFrame:
    """Personal data of each document: ``doc_id, text_key, base, learnt``, the last two arrays of ``start, rank, end``.

    ``base`` holds the fixed patterns, ``learnt`` the identifiers found through context and shape (rank 4) that
    overlap none of them. Null and empty texts hold nothing; repeated rows are reported each.
    """
    rows = texts(documents).select("doc_id", F.xxhash64("text").alias("text_key"), base_spans(F.col("text")).alias("base"), _candidates(F.col("text")).alias("tokens"))
    marked = F.transform("tokens", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), t["context"].alias("context"), t["shape"].alias("shape"), F.exists("base", lambda b: (b["start"] < t["end"]) & (b["end"] > t["start"])).cast("int").alias("seed")))
    found = saved(rows.withColumn("tokens", marked), "personal")
    tokens = found.where(F.size("tokens") > 0).select("text_key", F.explode("tokens").alias("t")).select("text_key", "t.*")
    unseen = tokens.where("seed = 0").join(_trusted(tokens), ["context", "shape"])
    span = F.struct(F.col("start"), F.lit(len(KINDS)).alias("rank"), F.col("end"))
    learnt = unseen.groupBy("text_key").agg(F.array_sort(F.collect_set(span)).alias("learnt"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    return found.join(learnt, "text_key", "left").select("doc_id", "text_key", "base", F.coalesce("learnt", none).alias("learnt"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, [*KINDS, "id"]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def masked(documents: DataFrame) -> DataFrame:
    """The documents, all columns kept, with each span of personal data replaced by its kind in brackets.

    Of overlapping spans the first stands for all they cover.
    """
    spans = personal_spans(documents).select("text_key", F.array_sort(F.concat("base", "learnt")).alias("spans")).where(F.size("spans") > 0).dropDuplicates(["text_key"])
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in [*KINDS, "id"]))
    text = F.col("row.text")

    def step(state, s):
        more = F.concat(state["out"], text.substr(state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0))), F.when(s["start"] >= state["at"], F.get(names, s["rank"])).otherwise(""))
        return F.struct(more.alias("out"), F.greatest(state["at"], s["end"]).alias("at"))

    clean = F.aggregate("spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step, lambda s: F.concat(s["out"], text.substr(s["at"] + 1, F.length(text))))
    # The documents' own columns stay inside one column, so none can clash with those joined to it.
    keyed = documents.select(F.struct("*").alias("row")).withColumn("text_key", F.xxhash64(F.coalesce(text, F.lit(""))))
    cleaned = F.when(F.col("spans").isNotNull(), clean).otherwise(text)
    return keyed.join(spans, "text_key", "left").select(*(cleaned.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))
