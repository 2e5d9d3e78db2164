"""Secret scan: candidates by pattern, false positives removed by a random forest.

Candidates are strings of twelve or more letters, digits and signs with a digit
among them, and whatever is assigned to a name like ``password``.  Many are numbers, addresses or file names.  A random forest tells
secrets from them by length, changes between kinds of characters, the share that
words of the corpus cover, signs of a path, and the words before the candidate.

It learns from labelled findings.  Where none are given, findings that their form
gives away are labelled: keys in the format of an issuer and values assigned to
a name like ``password`` are secrets; addresses, plain numbers, placeholders and
compounds of known words are not.  These marks aren't features of the forest,
so it also judges findings that lack them.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.sample import per_label
from cohortlens.session import saved
from cohortlens.sources.tables import read_table

CANDIDATE = r"(?<![A-Za-z0-9_+/~.\-])(?=[A-Za-z_+/~.\-]*[0-9])[A-Za-z0-9_+/~.\-]{11,}[A-Za-z0-9_+/~\-]={0,2}"
#: Characters before a candidate that are looked at.
BEFORE = 40
#: Formats of issued keys.
ISSUED = (
    r"^(AKIA|ASIA)[0-9A-Z]{16}$",
    r"^gh[pousr]_[A-Za-z0-9]{36,}$",
    r"^xox[abprs]-[A-Za-z0-9-]{10,}$",
    r"^sk_(live|test)_[A-Za-z0-9]{16,}$",
    r"^AIza[0-9A-Za-z_\-]{35}$",
    r"^eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+$",
)
#: A name that secrets are assigned to, with its sign; and words that are met near secrets.
NAME = r"(?i)(?:password|passwd|pwd|secret|token|api_?key|access_?key|credential)s?[\"']?\s*[:=]\s*"
ASSIGNED = NAME + r"[\"']?$"
#: An assignment with its value: all up to the closing quote, or else up to a space or a quote that ends a word.
ASSIGNMENT = NAME + r"(?:\"[^\"\r\n]+(?=\")|'[^'\r\n]+(?=')|[\"']?[^\s\"']++(?:[\"'][A-Za-z0-9][^\s\"']*+)*+)"
#: Signs that end a sentence or a bracket rather than a value without quotes.
CLOSING = r"(?<=.)[,;.)\]}>]+$"
NEAR = r"(?i)(pass|pwd|secret|token|key|auth|credential|bearer)"
#: One word of a text, as it stands in a sentence.
WORD = r"^\p{L}\p{Ll}*$"
#: Numbers, addresses and placeholders.
PLAIN = r"^[0-9.+/_~\-]+=*$|^[A-Za-z0-9.\-]+\.[a-z]{2,6}(/|$)|(.)\2{5,}"
#: Share of the distinct texts that a word must be in to count as known, and how many at least.
KNOWN_SHARE, KNOWN_IN = 1e-4, 5
#: Findings of each label that the forest learns from.
SAMPLE = 5000
TREES, DEPTH = 30, 6
FEATURES = ["length", "digits", "upper", "changes", "hexadecimal", "covered", "slashes", "dots", "near"]


def places(text: F.Column, pattern: str) -> F.Column:
    """``value`` and ``start`` of every match: the text between matches tells how far each lies from the start."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    step = lambda at, gap: at + F.length(gap["between"]) + F.length(gap["found"])
    none = F.array().cast("array<struct<value: string, start: bigint>>")

    def add(sofar: F.Column, gap: F.Column) -> F.Column:
        match = F.struct(gap["found"].alias("value"), (sofar["at"] + F.length(gap["between"])).alias("start"))
        return F.struct(step(sofar["at"], gap).alias("at"), F.concat(sofar["matches"], F.array(match)).alias("matches"))

    gaps = F.arrays_zip(between.alias("between"), found.alias("found"))
    return F.aggregate(gaps, F.struct(F.lit(0).cast("long").alias("at"), none.alias("matches")), add, lambda sofar: sofar["matches"])


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``value``, ``start`` (characters before it) and ``before`` for each place of a candidate in a text."""
    text = F.col("text")

    def assigned(match: F.Column) -> F.Column:
        name = F.regexp_extract(match["value"], f"^{NAME}[\"']?", 0)
        value = F.substring(match["value"], F.length(name) + 1, F.length(match["value"]))
        value = F.when(name.rlike("[\"']$"), value).otherwise(F.regexp_replace(value, CLOSING, ""))
        return F.struct(value.alias("value"), (match["start"] + F.length(name)).alias("start"))

    def with_before(match: F.Column) -> F.Column:
        start = match["start"].cast("int")
        first = F.greatest(start - BEFORE, F.lit(0))
        return F.struct(match["value"].alias("value"), match["start"].alias("start"), F.substring(text, first + 1, start - first).alias("before"))

    found = F.array_union(F.transform(places(text, ASSIGNMENT), assigned), places(text, CANDIDATE))
    return docs.select("doc_id", F.inline(F.transform(found, with_before)))


def without_candidates(text: str) -> F.Column:
    return F.regexp_replace(F.regexp_replace(text, ASSIGNMENT, " "), CANDIDATE, " ")


def with_features(findings: DataFrame, docs: DataFrame) -> DataFrame:
    """The findings with the forest's features.

    Known words are those that enough texts hold outside of candidates, so that no
    secret makes its own letters known.  Copies of a text count once."""
    parts = F.filter(F.split(F.lower("value"), "[^a-z]+"), lambda w: F.length(w) >= 3)
    pieces = findings.select("value").distinct().select("value", F.explode(parts).alias("word"))
    asked = saved(pieces, "finding-words")
    words = F.array_distinct(F.split(F.lower(without_candidates("text")), "[^a-z]+"))
    # Each copy of a text counts as its share of the copies, so only what repeats is joined and no text is shuffled.
    copy = F.xxhash64("text").alias("copy")
    repeated = saved(docs.select(copy).groupBy("copy").agg(F.count("*").alias("copies")).where("copies > 1"), "repeated-texts")
    shares = docs.select(copy, words.alias("words")).join(repeated, "copy", "left").select(
        (1.0 / F.coalesce("copies", F.lit(1))).alias("share"),
        F.explode(F.array_union(F.array(F.lit("")), F.coalesce("words", F.array().cast("array<string>")))).alias("word"),  # "" is in every text
    )
    counted = saved(
        shares.where("word = '' or length(word) >= 3").groupBy("word").agg(F.round(F.sum("share")).cast("long").alias("texts")), "word-counts"
    )
    all_texts = counted.where("word = ''").select((F.col("texts") * KNOWN_SHARE).alias("least"))
    known = counted.where(F.col("texts") >= KNOWN_IN).join(F.broadcast(all_texts), F.col("texts") >= F.col("least")).select("word")
    covered = saved(
        asked.join(saved(known, "known-words"), "word").groupBy("value").agg(F.sum(F.length("word")).alias("letters")), "covered"
    )
    value, length = F.col("value"), F.length("value").cast("double")
    kinds = F.translate(
        value, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "A" * 26 + "a" * 26 + "0" * 10
    )
    share = lambda pattern: F.regexp_count("value", F.lit(pattern)) / length
    return findings.join(covered, "value", "left").select(
        *findings.columns,
        length.alias("length"),
        share("[0-9]").alias("digits"),
        share("[A-Z]").alias("upper"),
        (F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) / length).alias("changes"),
        value.rlike("^[0-9a-fA-F]+$").cast("double").alias("hexadecimal"),
        F.least(F.coalesce("letters", F.lit(0)) / length, F.lit(1.0)).alias("covered"),
        share("/").alias("slashes"),
        share("[.]").alias("dots"),
        F.col("before").rlike(NEAR).cast("double").alias("near"),
    )


def given_away() -> F.Column:
    """1 for findings that their form shows to be secrets, 0 for those it shows not to be, else null.

    A known word isn't a secret, whatever stands before it.  Another plain word after a colon
    may be the next of a sentence ("The secret: Kellerman knew"), so it tells nothing."""
    issued = F.col("value").rlike("|".join(ISSUED))
    plain = F.col("value").rlike(PLAIN) | F.col("before").endswith("@")
    assigned = F.col("before").rlike(ASSIGNED)
    word = F.col("value").rlike(WORD)
    known = word & ((F.col("covered") >= 1) | (F.length("value") < 3))
    sentence = word & F.col("before").rlike(r":\s+$")
    return (
        F.when(issued, 1.0).when(plain | known, 0.0).when(sentence, F.lit(None)).when(assigned, 1.0)
        .when(F.col("covered") >= 0.7, 0.0)
    )


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``value``, ``start``, ``score`` and ``secret`` for each candidate.

    ``labelled``, if given: ``value``, ``before`` (the text before it) and
    ``label`` (1: a secret) of earlier findings.  A value that a text repeats is one
    finding at each place, judged by the words before that place.  Repeated rows have
    their findings once for each row.  A null text has none.  If all labels are
    equal or there are none, no forest can be grown: labelled findings then score
    0 or 1, and others 0.5, which counts as a secret.  Other columns aren't read."""
    found = saved(with_features(saved(candidates(docs), "candidates"), docs), "findings")
    known = found.withColumn("label", given_away()) if labelled is None else with_features(labelled, docs)
    known = per_label(known.where("label is not null"), "label", SAMPLE, ("value", "before"))
    known = saved(known.select(*FEATURES, "label"), "labelled-findings")
    if known.select("label").distinct().count() < 2:
        score = F.coalesce(given_away(), F.lit(0.5)) if labelled is None else F.lit(0.5)
        scored = found.withColumn("score", score)
    else:
        gathered = VectorAssembler(inputCols=FEATURES, outputCol="features")
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=0).fit(gathered.transform(known))
        scored = forest.transform(gathered.transform(found)).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "value", "start", "score", (F.col("score") >= 0.5).alias("secret"))


def without_secrets(docs: DataFrame, findings: DataFrame, instead: str = "[secret]") -> DataFrame:
    """The rows with the secrets of their doc_id replaced in ``text``; all else stays.

    Secrets of fewer than twelve characters are replaced where they aren't part of a longer word."""
    own = findings.where("secret").groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("value").alias("_values"))
    longest_first = F.array_sort("_values", lambda a, b: F.length(b) - F.length(a))
    alone = lambda value: F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
    replaced = lambda t, value: F.when(F.length(value) >= 12, F.replace(t, value, F.lit(instead))).otherwise(
        F.regexp_replace(t, alone(value), F.lit(instead))
    )
    text = F.aggregate(longest_first, F.col("text"), replaced)
    joined = docs.join(saved(own, "secrets"), F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
    return joined.withColumn("text", F.when(F.col("_values").isNull(), F.col("text")).otherwise(text)).select(docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate of the corpus, its score and whether it is a secret; values as checksums only."""
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score", "secret"
    )
