"""Licence texts and notices inside documents, found with DataFrame functions alone.

Documents are read in overlapping windows of words, of which only the shingles
that some template has are kept.  MinHash bands over these retrieve the
templates that a window may hold, and the share of a template's shingles that
stand in the window decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.license_texts import LICENSE_TEXTS
from batchlens.llm.workspace import LOOKUP_ROWS, Workspace

SHINGLE_WORDS = 5

SMALLEST_STEP = 16

SHORT_TEMPLATE = 16
"""Templates with fewer shingles than this are retrieved by any of them: a notice of a few words fills too little of a
window for bands."""

MISSED = 1e-4
"""Most probable share of windows in which bands do not retrieve a template that is there."""


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingle(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(SHINGLE_WORDS)])


def _starts(words: Column) -> Column:
    last = F.size(words) - SHINGLE_WORDS
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _shingles(text: Column) -> Column:
    # Bound as a lambda variable, the words are split once and not again for every shingle.
    each = F.transform(F.array(_words(text)), lambda words: F.transform(_starts(words), lambda i: _shingle(words, i)))
    return F.get(each, F.lit(0))


def _step(parts: int) -> int:
    """Step between windows, each two steps long: a template of up to one step lies whole inside some window."""
    return max(SMALLEST_STEP, 1 << (parts - 1).bit_length())


def band_count(parts: int, step: int, percent: int) -> int:
    """Bands of one minhash value that retrieve a template from a window which holds ``percent`` of it.

    At worst all the rest of the window is text of other templates.
    """
    similarity = parts * percent / 100 / (2 * step + parts * (1 - percent / 100))
    return math.ceil(math.log(MISSED) / math.log(1 - similarity))


def _bands(shingles: Column, bands: Column) -> Column:
    """The smallest hash of a set of shingles in every band."""

    def band(k: Column) -> Column:
        return F.struct(k.alias("band"), F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, k))).alias("low"))

    return F.transform(F.sequence(F.lit(1), bands), band)


def _apart(k: int, known: list[dict]) -> list[tuple[int, list[int]]]:
    """The shingles that tell a template from each related one of its form."""
    mine = set(known[k]["shingles"])
    others = [(o, set(t["shingles"])) for o, t in enumerate(known) if o != k and t["form"] == known[k]["form"]]
    return [(o, sorted(mine - theirs)) for o, theirs in others if mine & theirs]


def scan_licenses(
    docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75
) -> DataFrame:
    """Licences whose template a document holds by at least ``percent`` of its shingles.

    ``templates`` has ``license, form, text``.  Of several templates with one
    form only the closest counts at a place, and another one beside it if the
    wording that tells it from the closest is there too.  Returns one row per document id,
    licence and form: ``id_col, license, form, containment, first_word``.

    Whole texts are scanned.  Null texts and texts under five words match
    nothing and give no rows; rows that repeat an id count as one document;
    further columns are ignored.  Templates under five words are ignored.  The
    templates are read on the driver, as the list that they come from.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "licenses")
    hashed = templates.select("license", "form", F.array_distinct(_shingles(F.col("text"))).alias("shingles"))
    known = [r.asDict() | {"parts": len(r["shingles"])} for r in hashed.filter("size(shingles) > 0").collect()]
    # Templates of one form share their windows, so that the closest one can be told.
    steps = {t["form"]: max(_step(o["parts"]) for o in known if o["form"] == t["form"]) for t in known}
    long = [(k, t["parts"], steps[t["form"]]) for k, t in enumerate(known) if t["parts"] >= SHORT_TEMPLATE]
    bands = {step: max(band_count(parts, step, percent) for _, parts, s in long if s == step) for _, _, step in long}
    rows = [(k, t["license"], t["form"], t["parts"], _apart(k, known)) for k, t in enumerate(known)]
    apart = "array<struct<other: int, shingles: array<long>>>"
    table = spark.createDataFrame(rows, f"template int, license string, form string, parts int, apart {apart}")
    rows = [(h, k, steps[t["form"]], t["parts"] >= SHORT_TEMPLATE) for k, t in enumerate(known) for h in t["shingles"]]
    lookup = spark.createDataFrame(rows, "shingle long, template int, step int, long boolean")
    by_step = lookup.groupBy("shingle").agg(F.collect_set("step").alias("steps"))
    if len(rows) <= LOOKUP_ROWS:
        lookup, by_step = F.broadcast(lookup), F.broadcast(by_step)

    shingles = docs.select(F.col(id_col).alias("id"), F.posexplode_outer(_shingles(F.col(text_col))).alias("at", "shingle"))
    stepped = shingles.join(by_step, "shingle").select("id", "at", "shingle", F.explode("steps").alias("step"))
    window = F.floor(F.col("at") / F.col("step"))
    seen = stepped.select("id", "step", F.explode(F.array(window, window - 1)).alias("window"), "shingle", "at")
    seen = work.save(seen.groupBy("id", "step", "window", "shingle").agg(F.min("at").alias("at")), "seen")

    place = ["id", "step", "window"]
    count = F.coalesce(*[F.when(F.col("step") == step, F.lit(n)) for step, n in bands.items()], F.lit(None).cast("int"))
    signed = lookup.filter("long").groupBy("template", "step").agg(F.collect_set("shingle").alias("shingles"))
    signed = signed.select("template", "step", F.inline(_bands(F.col("shingles"), count)))
    windows = seen.groupBy(*place).agg(F.collect_set("shingle").alias("shingles")).withColumn("count", count).filter("count is not null")
    retrieved = windows.select(*place, F.inline(_bands(F.col("shingles"), F.col("count")))).join(signed, ["step", "band", "low"])
    short = seen.join(lookup.filter("not long"), ["step", "shingle"])
    retrieved = retrieved.select(*place, "template").union(short.select(*place, "template")).distinct()

    held = seen.join(retrieved, place).join(lookup.select("template", "shingle"), ["template", "shingle"])
    held = held.groupBy("id", "template", "window").agg(F.collect_set("shingle").alias("held"), F.min("at").alias("at"))
    verified = held.join(F.broadcast(table), "template").withColumn("share", F.size("held") / F.col("parts"))
    verified = verified.filter(F.col("share") * 100 >= percent)
    verified = verified.withColumn("rank", F.struct(F.size("held").alias("n"), "share", "template"))
    # A neighbouring window may hold only a part of what this one holds whole.
    beside = Window.partitionBy("id", "form").orderBy("window").rangeBetween(-1, 1)
    verified = verified.withColumn("rivals", F.collect_list("rank").over(beside))
    closer = f"""exists(rivals, r -> r > rank and exists(apart, a -> a.other = r.template and (size(a.shingles) = 0
        or size(array_intersect(held, a.shingles)) * 100 < {float(percent)} * size(a.shingles))))"""
    return verified.filter(~F.expr(closer)).groupBy(F.col("id").alias(id_col), "license", "form").agg(
        F.max("share").alias("containment"), F.min("at").alias("first_word")
    )


def document_licenses(spark, data_dir: str) -> DataFrame:
    """Common open licences and notices in the ``documents`` table."""
    templates = spark.createDataFrame(LICENSE_TEXTS, "license string, form string, text string")
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"), templates)
