"""Secrets in texts: known forms, and strings that a battery of randomness tests takes for random.

Known forms (assigned passwords and keys, access key ids, hexadecimal runs) are found by pattern.
Other long runs of letters and digits are tested for randomness in the encoding they seem to have:
a chi-squared test of even use of the alphabet, a runs test and a serial-correlation test. A run is
a secret unless the tests reject it as not random. The rejections are controlled by the
Benjamini-Hochberg rule, separately for each encoding and band of lengths since short runs give weak
tests; so at most about ``false_discoveries`` of what is thrown out in a band was random after all.
Only built-in expressions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freshcast.session import new_run_dir

_RUN = "[A-Za-z0-9+/_=-]"
#: Kind, pattern, the group whose length counts, and its least length. The lengths inside the patterns
#: only spare matches that would be dropped.
KINDS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("random", rf"(?<!{_RUN})(?=[A-Za-z+/_=-]*[0-9]){_RUN}{{20,}}", 0, 20),
)
_HEX, _BASE32 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _matches(text: Column, number: int) -> Column:
    """All matches of a kind as structs: lengths of the text before it, of the match and of the group that counts."""
    kind, pattern, group, _ = KINDS[number]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    valued = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.split(text, pattern, -1)
    rows = F.transform(found, lambda match, k: F.struct(
        F.lit(number).alias("kind"), k.alias("turn"), F.char_length(F.get(gaps, k)).alias("gap"), F.char_length(match).alias("length"),
        F.char_length(F.get(valued, k)).alias("counted"), (match if kind == "random" else F.lit(None).cast("string")).alias("body")))
    return F.when(text.rlike(pattern), rows).otherwise(F.array().cast("array<struct<kind:int,turn:int,gap:int,length:int,counted:int,body:string>>"))


def _upper_tail(z: Column) -> Column:
    """Probability of a standard normal value above ``z`` (logistic approximation, error below 0.0002)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(700.0))))


def _encoding(body: Column) -> Column:
    return F.when(body.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex").when(body.rlike("^[A-Z2-7]+=*$"), "base32").otherwise("base64")


def with_randomness(runs: DataFrame) -> DataFrame:
    """Adds encoding and p: how likely a random string of that encoding is to look as uneven as ``body`` does."""
    alphabet = F.when(F.col("encoding") == "hex", _HEX).when(F.col("encoding") == "base32", _BASE32).otherwise(_BASE64)
    plain = F.when(F.col("encoding") == "hex", F.lower("body")).otherwise(F.translate("body", "-_=", "+/"))
    codes = F.transform(F.split(plain, ""), lambda c: F.instr(F.col("alphabet"), c) - 1)
    n, size = F.size("codes"), F.length("alphabet")
    total = lambda values, term: F.aggregate(values, F.lit(0.0), lambda a, x: a + term(x))
    uses = total(F.array_distinct("codes"), lambda v: F.pow(F.size(F.filter("codes", lambda x: x == v)).cast("double"), F.lit(2.0)))
    neighbours = F.arrays_zip(F.slice("codes", F.lit(1), n - 1).alias("a"), F.slice("codes", F.lit(2), n - 1).alias("b"))
    middle = size / 2
    spread = F.greatest(total(F.col("codes"), lambda x: (x - F.col("mean")) * (x - F.col("mean"))), F.lit(1e-9))
    serial = total(F.col("next"), lambda p: (p["a"] - F.col("mean")) * (p["b"] - F.col("mean"))) / spread * F.sqrt(n)
    changes = 1 + total(F.col("next"), lambda p: ((p["a"] >= middle) != (p["b"] >= middle)).cast("double"))
    expected = 2 * F.col("high") * (n - F.col("high")) / n + 1
    runs_z = (changes - expected) / F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.25)))
    freedom = (size - 1).cast("double")
    cube = F.cbrt(F.greatest((size / n * uses - n) / freedom, F.lit(0.0)))
    uneven = (cube - (1 - 2 / (9 * freedom))) / F.sqrt(2 / (9 * freedom))
    worst = F.least(_upper_tail(uneven), 2 * _upper_tail(F.abs(runs_z)), 2 * _upper_tail(F.abs(serial)))
    return (runs.withColumn("encoding", _encoding(F.col("body"))).withColumn("alphabet", alphabet).withColumn("codes", F.filter(codes, lambda x: x >= 0))
            .withColumn("mean", total(F.col("codes"), lambda x: x) / n).withColumn("high", total(F.col("codes"), lambda x: (x >= middle).cast("double")))
            .withColumn("next", neighbours).withColumn("p", F.least(3 * worst, F.lit(1.0)))
            .drop("alphabet", "codes", "mean", "high", "next"))


def _not_random(tested: DataFrame, false_discoveries: float) -> DataFrame:
    """(encoding, band, cut): runs whose step of p is at most ``cut`` are rejected as not random."""
    steps = tested.groupBy("encoding", "band", "step").agg(F.count("*").alias("runs"))
    group = Window.partitionBy("encoding", "band")
    upto = F.sum("runs").over(group.orderBy("step").rowsBetween(Window.unboundedPreceding, 0))
    allowed = F.pow(F.lit(10.0), (F.col("step") + 1) / 10) <= false_discoveries * upto / F.sum("runs").over(group)
    return steps.withColumn("allowed", allowed).filter("allowed").groupBy("encoding", "band").agg(F.max("step").alias("cut"))


def secret_spans(docs: DataFrame, false_discoveries: float = 0.01, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, kind, first, beyond): every secret by its characters; ``kind`` is its place in KINDS.

    A missing text has none. Rows that repeat an id and text count once.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "secrets")
    text = F.col("text")
    found = F.flatten(F.array(*(_matches(text, k) for k in range(len(KINDS)))))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
            .select("id", F.xxhash64("text").alias("text_hash"), F.explode(found).alias("match")).select("id", "text_hash", "match.*")
            .dropDuplicates(["id", "text_hash", "kind", "turn"]))
    order = Window.partitionBy("id", "text_hash", "kind").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    least = F.element_at(F.lit([k[3] for k in KINDS]).cast("array<int>"), F.col("kind") + 1)
    placed = (rows.withColumn("beyond", F.sum(F.col("gap") + F.col("length")).over(order)).withColumn("first", F.col("beyond") - F.col("length"))
              .filter(F.col("counted") >= least).select("id", "kind", "first", "beyond", "body"))
    placed.write.parquet(f"{path}/spans")
    placed = spark.read.parquet(f"{path}/spans")
    tested = (with_randomness(placed.filter("body is not null"))
              .select("id", "kind", "first", "beyond", "encoding", F.floor(F.log2(F.col("beyond") - F.col("first")) * 2).alias("band"),
                      F.floor(10 * F.log10(F.greatest("p", F.lit(1e-30)))).alias("step")))
    rejected = _not_random(tested, false_discoveries)
    random = tested.join(rejected, ["encoding", "band"], "left").filter("cut is null or step > cut")
    return placed.filter("body is null").select("id", "kind", "first", "beyond").unionByName(random.select("id", "kind", "first", "beyond"))


def secrets_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per id: how many secrets of each known form, a digest of their spans, and all spans as ``kind:start:end``.

    Spans are ordered by start, then kind; ends are exclusive. Every id has a row, also without a
    secret; rows that share an id give one row with the spans of all their texts. Other columns are
    ignored.
    """
    spans = secret_spans(docs, id_col=id_col, text_col=text_col)
    names = F.lit([k[0] for k in KINDS])
    shown = F.concat_ws(":", F.element_at(names, F.col("kind") + 1), "first", "beyond")
    known = len(KINDS) - 1
    listed = lambda spans: F.concat_ws(",", F.transform(F.sort_array(spans), lambda s: s["shown"]))
    entry = F.struct("first", "kind", "beyond", shown.alias("shown"))
    found = (spans.groupBy("id").agg(*(F.count(F.when(F.col("kind") == k, 1)).alias(f"n_{KINDS[k][0]}") for k in range(known)),
                                     F.collect_list(entry).alias("spans")).withColumnRenamed("id", "span_id"))
    ids = docs.select(F.col(id_col).alias("id")).distinct()
    spans_or_none = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    return (ids.join(found, F.col("id").eqNullSafe(F.col("span_id")), "left")
            .select(F.col("id").alias(id_col), *(F.coalesce(f"n_{KINDS[k][0]}", F.lit(0)).cast("long").alias(f"n_{KINDS[k][0]}") for k in range(known)),
                    F.sha2(listed(F.filter(spans_or_none, lambda s: s["kind"] < known)), 256).alias("base_sha256"), listed(spans_or_none).alias("spans")))


def redact_secrets(docs: DataFrame, mask: str = "[secret]", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; all columns and rows stay.

    The spans are stored first: as long as they are few, texts then need no shuffle to meet them.
    """
    path = new_run_dir(docs.sparkSession, "secret_spans")
    (secret_spans(docs, id_col=id_col, text_col=text_col).groupBy(F.col("id").alias("_span_id"))
     .agg(F.sort_array(F.collect_set(F.struct("first", "beyond"))).alias("_spans")).write.parquet(path))
    spans = docs.sparkSession.read.parquet(path)
    text = F.col(text_col)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        piece = F.when(span["first"] >= done["at"], F.concat(text.substr(done["at"].cast("int") + 1, (span["first"] - done["at"]).cast("int")), F.lit(mask))).otherwise("")
        return F.struct(F.greatest(done["at"], span["beyond"]).alias("at"), F.concat(done["out"], piece).alias("out"))

    rebuilt = F.aggregate("_spans", start, step, lambda done: F.concat(done["out"], text.substr(done["at"].cast("int") + 1, F.char_length(text))))
    return (docs.join(spans, docs[id_col] == F.col("_span_id"), "left")
            .select(*(F.when(F.col("_spans").isNotNull(), rebuilt).otherwise(text).alias(c) if c == text_col else docs[c] for c in docs.columns)))
